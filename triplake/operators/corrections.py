"""Lines that record one trip twice, the second time with slightly changed values."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.schemas import SILVER_COLUMNS


@dataclass(frozen=True)
class Change:
    """A kind of correction: the columns that it may change and by how much (seconds for times, None for any value).
    All other columns agree, which is what rows are brought together by. ``alike`` names columns that change by the same amount."""

    limits: Mapping[str, float | None]
    alike: tuple[str, ...] = field(default=())


CHANGES = {
    "times": Change({"pickup_datetime": 60, "dropoff_datetime": 120}),
    "amounts": Change({"fare_amount": 5, "total_amount": 5}, alike=("fare_amount", "total_amount")),
    "route": Change({"trip_distance": 0.5, "dropoff_location_id": None}),
}

#: Length of a stretch of time within which rows are compared, in units of the largest change of the pickup time.
STRETCH = 5


def _number(df: DataFrame, c: str) -> Column:
    return F.unix_timestamp(c) if dict(df.dtypes)[c].startswith("timestamp") else F.col(c)


def corrected_trips(trips: DataFrame, row_id: str, changes: Mapping[str, Change] = CHANGES) -> DataFrame:
    """Pairs of rows that record the same trip: ``first`` and ``second`` (ids, the smaller one first) and the ``change``.

    ``trips`` has the silver columns and a unique ``row_id``, and no two rows that agree in all silver columns. Each kind
    of change joins the rows with themselves on the columns that it leaves alone, and both sides are the same plan, so the
    rows are shuffled once. Where those columns don't hold a time, rows meet only within the same stretch of time, so
    frequent kinds of trips don't form large groups; rows near its end are in the next stretch too."""
    found = []
    for name, change in changes.items():
        keys = [c for c in SILVER_COLUMNS if c not in change.limits]
        values = [_number(trips, c).alias(f"_{c}") for c in change.limits]
        rows = trips.select(F.col(row_id).alias("id"), *keys, *values)
        apart = {c: F.round(F.col(f"b._{c}") - F.col(f"a._{c}"), 4) for c in change.limits}
        near = [F.abs(apart[c]) <= most for c, most in change.limits.items() if most is not None]
        near += [apart[a] == apart[b] for a, b in zip(change.alike, change.alike[1:])]
        limit = change.limits.get("pickup_datetime")
        if limit is not None:
            time, length = F.col("_pickup_datetime"), STRETCH * limit
            rows = rows.withColumn("_stretch", F.explode(F.sequence(F.floor(time / length), F.floor((time + limit) / length))))
            keys = [*keys, "_stretch"]
            # Two rows can share two stretches; they are paired in the later row's own.
            near.append(F.col("a._stretch") == F.floor(F.greatest("a._pickup_datetime", "b._pickup_datetime") / length))
        same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in keys]
        pairs = rows.alias("a").join(rows.alias("b"), reduce(Column.__and__, [*same, *near], F.col("a.id") < F.col("b.id")))
        found.append(pairs.select(F.col("a.id").alias("first"), F.col("b.id").alias("second"), F.lit(name).alias("change")))
    return reduce(DataFrame.unionAll, found)
