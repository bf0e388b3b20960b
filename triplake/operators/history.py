"""A lookup that keeps its history: versions of each row with the time they are valid, and joins as of a time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALIDITY = ("valid_from", "valid_to")


def first_version(lookup: DataFrame) -> DataFrame:
    """A history with one version of each row, valid at any time."""
    never = F.lit(None).cast("timestamp_ntz")
    return lookup.select("*", *(never.alias(c) for c in VALIDITY))


def next_version(history: DataFrame, lookup: DataFrame, key: str, since: str) -> DataFrame:
    """The history once ``lookup`` holds from the wall-clock time ``since`` on, later than all times in it.

    Rows that changed or left end their version then; changed and new rows begin one. Unchanged rows keep
    theirs. Texts are compared exactly, and NULL equals NULL. Keys are unique in the lookup."""
    values = [c for c in lookup.columns if c != key]
    at = F.lit(since).cast("timestamp_ntz")
    now = history.filter("valid_to IS NULL")
    same = reduce(Column.__and__, [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in [key, *values]])
    kept = now.alias("old").join(lookup.alias("new"), same, "left_semi")
    ended = now.alias("old").join(lookup.alias("new"), same, "left_anti").withColumn("valid_to", at)
    begun = lookup.alias("new").join(now.alias("old"), same, "left_anti").select("*", at.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    return reduce(DataFrame.unionByName, [history.filter("valid_to IS NOT NULL"), kept, ended, begun]).select(*history.columns)


def as_of_join(rows: DataFrame, history: DataFrame, key: str, roles: Mapping[str, str], time: str, columns: Sequence[str]) -> DataFrame:
    """Each row with ``columns`` of the version valid at ``time``, once for each role: ``roles`` maps a key column of the rows to the
    prefix of the columns that it adds. Rows without a version stay, with NULLs.

    The join is on the key, with the validity as a further condition, so it is a hash join for any size."""
    for own, prefix in roles.items():
        version = history.select(F.col(key).alias("_key"), *(F.col(c).alias(f"_{c}") for c in VALIDITY), *(F.col(c).alias(f"{prefix}_{c}") for c in columns))
        begun = F.col("_valid_from").isNull() | (F.col("_valid_from") <= F.col(time))
        lasts = F.col("_valid_to").isNull() | (F.col(time) < F.col("_valid_to"))
        rows = rows.join(version, (F.col(own) == F.col("_key")) & begun & lasts, "left").drop("_key", *(f"_{c}" for c in VALIDITY))
    return rows
