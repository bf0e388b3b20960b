"""Intermediate tables and size-checked broadcasts shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.session import checkpoint_dir

BROADCAST_ROWS = 2_000_000


def shared_folder(spark, name: str) -> str:
    """A new folder name under the cluster's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/corpus-{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, **options) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage where several plans read the same rows. The files survive lost
    executors and take less room than a checkpoint of the same rows. ``options`` are the writer's."""
    path = shared_folder(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when the (stored) table has at most ``limit`` rows; a
    larger one is left to Spark's shuffle joins."""
    return F.broadcast(df) if df.count() <= limit else df
