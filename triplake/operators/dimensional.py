"""Dimensional modelling: dimensions, the trip fact and the labelled wide table.

Dimensions are small by construction (codes, calendar dates, zones). Joins of the
fact against a stored or materialised dimension broadcast it after counting its
rows (cheap on a stored table); a dimension over the limit falls back to a shuffle
join chosen by Spark. Joins against a small lookup file (``checked=False``) carry
no hint: Spark broadcasts on the file's size statistics and AQE re-checks sizes
at run time. Either way the fact is not shuffled while dimensions stay small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions.expressions import calendar_parts, date_key, decode_labels, sql_text, surrogate_key
from triplake.schemas import (
    FACT_COLUMNS,
    PAYMENT_DEFAULT,
    PAYMENT_LABELS,
    RATECODE_DEFAULT,
    RATECODE_LABELS,
    VENDOR_DEFAULT,
    VENDOR_LABELS,
    WIDE_COLUMNS,
)
from triplake.session import cut_lineage

# Largest dimension (in rows) that joins broadcast; larger ones use a shuffle join.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_checked(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Return ``dim`` with a broadcast hint when it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even when the
    table turns out to be large; beyond the limit the plain DataFrame is returned and
    Spark (with AQE) picks a shuffle join.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def union_keys(df: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Distinct values found in any of ``columns``, in one scan, as column ``name``."""
    return df.select(F.explode(F.array(*[F.col(c) for c in columns])).alias(name)).distinct()


def lookup_join(lookup: DataFrame, lookup_key: str, keys: DataFrame, key: str) -> DataFrame:
    """Lookup rows whose key occurs in ``keys`` (a semi join; each row at most once)."""
    return lookup.join(keys, lookup[lookup_key] == keys[key], "left_semi")


def dimension_left_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    max_rows: int = BROADCAST_ROW_LIMIT,
    checked: bool = True,
) -> DataFrame:
    """Attach dimension attributes; facts without a dimension row keep NULLs.
    With ``checked`` the dimension is counted and broadcast when small (pass a stored
    or materialised dimension); otherwise Spark chooses the join on size statistics."""
    d = broadcast_checked(dim, max_rows) if checked else dim
    return fact.join(d, fact[fact_key] == d[dim_key], "left").drop(d[dim_key])


def role_playing_join(
    fact: DataFrame,
    dim: DataFrame,
    dim_key: str,
    roles: Mapping[str, str],
    attributes: Mapping[str, str],
    max_rows: int = BROADCAST_ROW_LIMIT,
    checked: bool = True,
) -> DataFrame:
    """Join one dimension once per role. ``roles`` maps a fact key column to a column
    prefix; ``attributes`` maps dimension columns to suffixes. For example location
    joined as pickup and drop-off gives pickup_borough and dropoff_borough.

    Every role joins the same projection of the dimension and renames afterwards,
    so Spark broadcasts the dimension once and reuses it for the other roles."""
    projected = dim.select(dim_key, *attributes)
    if checked:
        projected = broadcast_checked(projected, max_rows)
    out = fact
    for fact_key, prefix in roles.items():
        left, right = out.alias("__fact"), projected.alias(f"__{prefix}")
        joined = left.join(right, F.col(f"__fact.{fact_key}") == F.col(f"__{prefix}.{dim_key}"), "left")
        out = joined.select(
            *[F.col(f"__fact.{c}") for c in out.columns],
            *[F.col(f"__{prefix}.{a}").alias(f"{prefix}_{suffix}") for a, suffix in attributes.items()],
        )
    return out


def code_dimension(
    gold: DataFrame, code_column: str, id_name: str, label_name: str, labels: Mapping[int, str], default: str
) -> DataFrame:
    """One row per distinct code of ``gold``, with its label, sorted by code."""
    return (
        gold.select(F.col(code_column).alias(id_name))
        .distinct()
        .withColumn(label_name, decode_labels(id_name, labels, default))
        .orderBy(id_name)
    )


def dim_payment(gold: DataFrame, labels: Mapping[int, str] = PAYMENT_LABELS, default: str = PAYMENT_DEFAULT) -> DataFrame:
    """Payment dimension: each payment code in gold with its label, sorted by code."""
    return code_dimension(gold, "payment_type", "payment_type_id", "payment_type", labels, default)


def dim_vendor(gold: DataFrame, labels: Mapping[int, str] = VENDOR_LABELS, default: str = VENDOR_DEFAULT) -> DataFrame:
    """Vendor dimension: each vendor code in gold with the provider name, sorted by code."""
    return code_dimension(gold, "VendorID", "vendor_id", "vendor_name", labels, default)


def dim_ratecode(
    gold: DataFrame, labels: Mapping[int, str] = RATECODE_LABELS, default: str = RATECODE_DEFAULT
) -> DataFrame:
    """Rate-code dimension: each integer rate code in gold with its label, sorted by code."""
    return code_dimension(gold, "RatecodeID", "ratecode_id", "ratecode_name", labels, default)


def dim_date(gold: DataFrame) -> DataFrame:
    """Date dimension: each calendar date on which a gold trip was picked up (gaps
    stay), with year, month, day and weekday (``week``, Sunday = 1)."""
    dates = gold.select(F.to_date("pickup_datetime").alias("d")).distinct()
    parts = calendar_parts("d")
    return dates.select(
        date_key("d").alias("date_id"),
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["day"].alias("day"),
        parts["week"].alias("week"),
    )


def location_ids_used(gold: DataFrame) -> DataFrame:
    """Distinct zone IDs used at either end of a gold trip, found in the lookup or not."""
    return union_keys(gold, ["pickup_location_id", "dropoff_location_id"], "location_id")


def dim_location(gold: DataFrame, zones: DataFrame) -> DataFrame:
    """Lookup zones used as pickup or drop-off by any gold trip, columns copied."""
    used = lookup_join(zones, "LocationID", location_ids_used(gold), "location_id")
    return used.select(
        F.col("LocationID").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone"),
    )


def star_dimensions(gold: DataFrame, zones: DataFrame) -> dict[str, DataFrame]:
    """All five dimensions from one scan of gold.

    The scan finds the distinct codes, pickup dates and zone IDs together. They are few, and
    each dimension is then built from its part of them."""
    sources = {
        "payment_type": F.col("payment_type"),
        "VendorID": F.col("VendorID"),
        "RatecodeID": F.col("RatecodeID"),
        "pickup_datetime": F.unix_date(F.to_date("pickup_datetime")),
        "pickup_location_id": F.col("pickup_location_id"),
        "dropoff_location_id": F.col("dropoff_location_id"),
    }
    members = F.array(*[F.struct(F.lit(s).alias("source"), c.cast("int").alias("member")) for s, c in sources.items()])
    found = cut_lineage(gold.select(F.inline(members)).distinct())

    def column(source: str) -> DataFrame:
        return found.filter(F.col("source") == source).select(F.col("member").alias(source))

    ends = found.filter(F.col("source").endswith("location_id"))
    return {
        "dim_payment": dim_payment(column("payment_type")),
        "dim_date": dim_date(column("pickup_datetime").select(F.date_from_unix_date("pickup_datetime").alias("pickup_datetime"))),
        "dim_location": dim_location(ends.select(F.col("member").alias("pickup_location_id"), F.col("member").alias("dropoff_location_id")), zones),
        "dim_vendor": dim_vendor(column("VendorID")),
        "dim_ratecode": dim_ratecode(column("RatecodeID")),
    }


def fact_trips(gold: DataFrame) -> DataFrame:
    """Trip fact: one row per gold row with a surrogate key and six foreign keys."""
    return gold.select(
        surrogate_key().alias("trip_id"),
        F.col("VendorID").alias("vendor_id"),
        date_key("pickup_datetime").alias("date_id"),
        "pickup_location_id",
        "dropoff_location_id",
        F.col("payment_type").alias("payment_type_id"),
        F.col("RatecodeID").alias("ratecode_id"),
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "total_amount",
        "store_and_fwd_flag",
        "trip_duration",
    ).select(*FACT_COLUMNS)


def trip_analytics(
    fact: DataFrame,
    dates: DataFrame,
    locations: DataFrame,
    vendors: DataFrame,
    ratecodes: DataFrame,
    payments: DataFrame,
    max_rows: int = BROADCAST_ROW_LIMIT,
    checked: bool = True,
) -> DataFrame:
    """Wide table: each fact row labelled from the five dimensions (six left joins,
    location twice). Keys without a dimension row give NULL labels. Pass
    ``checked=False`` when the dimensions already carry broadcast decisions."""
    out = dimension_left_join(
        fact, dates.select("date_id", "day", "month", "year"), "date_id", "date_id", max_rows, checked
    )
    out = role_playing_join(
        out,
        locations,
        "location_id",
        {"pickup_location_id": "pickup", "dropoff_location_id": "dropoff"},
        {"borough": "borough", "zone": "zone"},
        max_rows,
        checked,
    )
    out = dimension_left_join(out, vendors, "vendor_id", "vendor_id", max_rows, checked)
    out = dimension_left_join(out, ratecodes, "ratecode_id", "ratecode_id", max_rows, checked)
    out = dimension_left_join(out, payments, "payment_type_id", "payment_type_id", max_rows, checked)
    return out.select(*WIDE_COLUMNS)


def label_gold(gold: DataFrame, zones: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The wide rows in a single pass over gold, followed by the gold columns named in ``keep``.

    Gives the same rows as building the dimensions from gold and joining them to the
    fact: every code and date of the fact is in its dimension by construction, so the
    code labels and date parts are computed in place, and only the zone lookup is
    joined, once per trip end (a small file that Spark broadcasts on its size
    statistics, one broadcast reused for both ends). Reports use this plan because
    it reads the trip lines once instead of once per dimension.
    """
    lookup = zones.select(
        F.col("LocationID").alias("location_id"), F.col("Borough").alias("borough"), F.col("Zone").alias("zone")
    )
    g, pu, do = gold.alias("g"), lookup.alias("pu"), lookup.alias("do")
    joined = g.join(pu, F.col("g.pickup_location_id") == F.col("pu.location_id"), "left").join(
        do, F.col("g.dropoff_location_id") == F.col("do.location_id"), "left"
    )
    def label(code: str, labels: Mapping[int, str], default: str) -> str:
        branches = " ".join(f"WHEN {int(k)} THEN {sql_text(v)}" for k, v in labels.items())
        return f"CASE g.{code} {branches} ELSE {sql_text(default)} END"

    # One projection from SQL text: a single call builds all sixteen columns.
    return joined.selectExpr(
        "monotonically_increasing_id() AS trip_id",
        "dayofmonth(g.pickup_datetime) AS day",
        "month(g.pickup_datetime) AS month",
        "year(g.pickup_datetime) AS year",
        "pu.borough AS pickup_borough",
        "pu.zone AS pickup_zone",
        "do.borough AS dropoff_borough",
        "do.zone AS dropoff_zone",
        f"{label('VendorID', VENDOR_LABELS, VENDOR_DEFAULT)} AS vendor_name",
        "g.passenger_count",
        "g.trip_distance",
        "g.fare_amount",
        "g.total_amount",
        "g.trip_duration",
        f"{label('RatecodeID', RATECODE_LABELS, RATECODE_DEFAULT)} AS ratecode_name",
        f"{label('payment_type', PAYMENT_LABELS, PAYMENT_DEFAULT)} AS payment_type",
        *(f"g.{c}" for c in keep),
    )
