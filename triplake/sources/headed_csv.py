"""A Spark data source for CSV files whose columns are bound by each file's own header.

Spark's reader binds all files of a call to one list of columns. Deliveries differ: some have an index
column with a blank header, or another order of columns. Here every task reads the header of the
file that it parses, so files of any mix load in one call, no header reaches the driver, and the data are
read once. Parsing is Arrow's, a block of rows at a time.

    spark.dataSource.register(HeadedCsv)
    spark.read.format("headed_csv").option("columns", "a,b").load("s3a://landing/*.csv")
"""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterator
from dataclasses import dataclass
from fnmatch import fnmatchcase

import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from triplake.sources.files import open_store

FILE = "source_file"
INDEX = "_c0"
BLOCK_BYTES = 16 << 20
PARTITION_BYTES = 128 << 20


@dataclass
class CsvFiles(InputPartition):
    """Files that one task reads, one after the other."""

    paths: list[str]


def list_files(path: str) -> list[tuple[str, int]]:
    """Name and size of the file ``path``, of those below a folder, or of those that match a pattern, in order. Names that
    start with a dot or an underscore are left out, as Spark does."""
    system, place = open_store(path)
    store = path.removesuffix(place)
    if "*" in place or "?" in place:
        folder = place[: min(place.find(c) for c in "*?" if c in place)].rpartition("/")[0]
        depth = place.count("/")
        fits = lambda name: name.count("/") >= depth and fnmatchcase("/".join(name.split("/")[: depth + 1]), place)
    else:
        info = system.get_file_info(place)
        if info.type == fs.FileType.File:
            return [(path, info.size)]
        folder, fits = place, lambda name: True
    found = []
    for info in system.get_file_info(fs.FileSelector(folder, recursive=True)):
        hidden = any(part[:1] in "._" for part in info.path[len(folder) :].strip("/").split("/"))
        if info.type == fs.FileType.File and not hidden and fits(info.path):
            found.append((store + info.path, info.size))
    return sorted(found)


class HeadedCsv(DataSource):
    """Options: ``path`` or ``paths`` (a JSON list), and ``columns``, the wanted ones, joined with commas."""

    @classmethod
    def name(cls) -> str:
        return "headed_csv"

    def schema(self) -> str:
        return ", ".join(f"`{name}` string" for name in [*self.options["columns"].split(","), FILE])

    def reader(self, schema) -> HeadedCsvReader:
        return HeadedCsvReader(json.loads(self.options.get("paths", "null")) or [self.options["path"]], schema.names[:-1])


class HeadedCsvReader(DataSourceReader):
    def __init__(self, paths: list[str], columns: list[str]):
        self.paths, self.columns = paths, columns

    def partitions(self) -> list[CsvFiles]:
        """Small files share a task. A file is never cut, since a quoted value may hold line breaks anywhere."""
        parts, room = [CsvFiles([])], PARTITION_BYTES
        for path in self.paths:
            for name, size in list_files(path):
                if parts[-1].paths and size > room:
                    parts.append(CsvFiles([]))
                    room = PARTITION_BYTES
                parts[-1].paths.append(name)
                room -= size
        return parts

    def read(self, partition: CsvFiles) -> Iterator[pa.RecordBatch]:
        for path in partition.paths:
            system, place = open_store(path)
            with system.open_input_stream(place) as stream:
                for rows in parse_csv(stream, self.columns):
                    yield rows.append_column(FILE, pa.array([path] * rows.num_rows, pa.string()))


def parse_csv(stream, columns: list[str]) -> Iterator[pa.RecordBatch]:
    """The wanted columns of a headed CSV stream as text, NULL where the header lacks them.

    Unquoted nothing is NULL, quoted nothing is empty text. A blank header is called ``_c0``. Lines with too few values, such
    as the last one of a cut transfer, get NULL for the rest; surplus values are ignored."""
    blank = ["", " "] if INDEX in columns else []
    wanted = [*columns, *blank]
    uneven: list[str] = []

    def keep(row: arrow_csv.InvalidRow) -> str:
        uneven.append(row.text)
        return "skip"

    first = stream.read(BLOCK_BYTES)
    if not first.strip():
        return
    header = next(csv.reader(io.StringIO(first.partition(b"\n")[0].decode("utf-8-sig"))))
    reader = arrow_csv.open_csv(
        pa.PythonFile(_Joined(first, stream), "r"),
        read_options=arrow_csv.ReadOptions(block_size=BLOCK_BYTES, use_threads=False),
        parse_options=arrow_csv.ParseOptions(newlines_in_values=True, invalid_row_handler=keep),
        convert_options=arrow_csv.ConvertOptions(
            include_columns=wanted, include_missing_columns=True, column_types=dict.fromkeys(wanted, pa.string()), null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=False
        ),
    )
    names = [name.strip() or INDEX for name in header]
    for rows in reader:
        found = {name: rows.column(i) for i, name in enumerate(wanted) if rows.column(i).null_count < rows.num_rows or name not in blank}
        for name in blank:
            if name in found:
                found[INDEX] = found[name]
        yield pa.RecordBatch.from_arrays([found[name] for name in columns], columns)
    if uneven:
        lines = [dict(zip(names, line)) for text in uneven for line in csv.reader(io.StringIO(text), quoting=csv.QUOTE_NOTNULL)]
        yield pa.RecordBatch.from_arrays([pa.array([line.get(name) for line in lines], pa.string()) for name in columns], columns)


class _Joined(io.RawIOBase):
    """A stream whose first bytes have been read already."""

    def __init__(self, first: bytes, rest):
        self.first, self.rest = first, rest

    def readable(self) -> bool:
        return True

    def read(self, size: int = -1) -> bytes:
        if self.first:
            found, self.first = (self.first, b"") if size < 0 else (self.first[:size], self.first[size:])
            return found
        return self.rest.read(None if size < 0 else size)
