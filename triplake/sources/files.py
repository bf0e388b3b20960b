"""Access to files from Python code that runs inside tasks, in every storage that Arrow knows."""

from __future__ import annotations

from pyarrow import fs

#: Spark's names of storage schemes that Arrow calls otherwise.
SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Spark path and the place in it."""
    scheme, found, rest = path.partition(":")
    if not found:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{SCHEMES.get(scheme, scheme)}:{rest}")
