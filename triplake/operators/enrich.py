"""Silver -> gold enrichment: time parts, decoded flag, integer codes, duration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from triplake.functions.expressions import cast_numeric, decode_flag, duration_minutes, time_parts
from triplake.schemas import GOLD_COLUMNS


def to_gold(silver: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One gold row per silver row, followed by the columns named in ``keep``.

    Passenger count and rate code become int by truncation toward zero (0.5 -> 0,
    out-of-range -> NULL); the store-and-forward flag is decoded; pickup hour, day
    and month are added, and the trip duration in whole minutes (may be negative).
    All expressions are built-in, so the projection is one code-generated stage.
    """
    parts = time_parts("pickup_datetime")
    derived = {
        "passenger_count": cast_numeric("passenger_count", "int"),
        "RatecodeID": cast_numeric("RatecodeID", "int"),
        "store_and_fwd_flag": decode_flag("store_and_fwd_flag"),
        "pickup_hour": parts["hour"],
        "pickup_day": parts["day"],
        "pickup_month": parts["month"],
        "trip_duration": duration_minutes("pickup_datetime", "dropoff_datetime"),
    }
    return silver.select(*[derived[c].alias(c) if c in derived else c for c in GOLD_COLUMNS], *keep)
