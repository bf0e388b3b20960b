"""Operational reports over gold or wide trip rows: demand, revenue, shares, ranks.

All are grouped aggregations with partial aggregation before the shuffle, so a hot
pickup zone is reduced on each partition first. Revenue is an exact decimal(18,2)
sum. Shares divide by a total computed as a scalar subquery (a separate small
aggregation), which avoids both a cross join and a single-partition window.
Joins with the zone lookup carry no hint: it is a small file, so Spark broadcasts
it on its size statistics, and AQE re-checks sizes at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions.expressions import money_sum

MONEY = "decimal(18,2)"


def _revenue() -> F.Column:
    return money_sum("total_amount")


def _trips() -> F.Column:
    return F.count(F.lit(1))


def negative_duration_by_vendor(gold: DataFrame) -> DataFrame:
    """Per vendor: trips, trips ending before they start, their share, and the minimum."""
    return gold.groupBy("VendorID").agg(
        _trips().alias("trips"),
        F.count_if(F.col("trip_duration") < 0).alias("negative_trips"),
        (F.count_if(F.col("trip_duration") < 0) / _trips()).alias("negative_share"),
        F.min("trip_duration").alias("min_duration"),
    )


def revenue_by_year_month(gold: DataFrame) -> DataFrame:
    """Trips and revenue per (year, month) of pickup, years kept apart, ordered."""
    return (
        gold.groupBy(F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month"))
        .agg(_trips().alias("trips"), _revenue().alias("revenue"))
        .orderBy("year", "month")
    )


def hourly_demand_by_zone(gold: DataFrame) -> DataFrame:
    """Trips, passengers and revenue per (pickup zone ID, pickup hour), dates merged."""
    return gold.groupBy("pickup_location_id", "pickup_hour").agg(
        _trips().alias("trips"),
        F.sum("passenger_count").cast("long").alias("passengers"),
        _revenue().alias("revenue"),
    )


def daily_trip_summary(gold: DataFrame) -> DataFrame:
    """Per pickup date: trips, revenue, mean distance and mean duration (unrounded)."""
    return gold.groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(
        _trips().alias("trips"),
        _revenue().alias("revenue"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("trip_duration").alias("avg_duration"),
    )


def revenue_by_label(wide: DataFrame, label: str) -> DataFrame:
    """Trips and revenue per label column, highest revenue first, ties by label."""
    return (
        wide.groupBy(label)
        .agg(_trips().alias("trips"), _revenue().alias("revenue"))
        .orderBy(F.desc("revenue"), F.col(label).asc_nulls_last())
    )


def revenue_by_vendor(wide: DataFrame) -> DataFrame:
    """Trips and revenue per vendor name ('Unknown' merges unmapped codes)."""
    return revenue_by_label(wide, "vendor_name")


def revenue_by_ratecode(wide: DataFrame) -> DataFrame:
    """Trips and revenue per rate-code label ('Unknown' merges 99 and unmapped codes)."""
    return revenue_by_label(wide, "ratecode_name")


def fare_efficiency_by_hour(gold: DataFrame) -> DataFrame:
    """Per pickup hour: trips and sum(fare) / sum(distance), unrounded."""
    return gold.groupBy("pickup_hour").agg(
        _trips().alias("trips"),
        F.try_divide(F.sum("fare_amount"), F.sum("trip_distance")).alias("fare_per_distance"),
    )


def payment_mix_by_borough(wide: DataFrame) -> DataFrame:
    """Pivot of trip counts: one row per pickup borough, one column per payment label."""
    labels = {"Cash": "cash", "Credit Card": "credit_card", "Dispute": "dispute", "No Charges": "no_charges", "Other": "other"}
    pivoted = wide.groupBy("pickup_borough").pivot("payment_type", list(labels)).agg(_trips())
    return pivoted.select(
        "pickup_borough", *[F.coalesce(F.col(f"`{k}`"), F.lit(0)).cast("long").alias(v) for k, v in labels.items()]
    )


def passenger_count_distribution(gold: DataFrame) -> DataFrame:
    """Trips per integer passenger count and their share of all gold rows."""
    counts = gold.groupBy("passenger_count").agg(_trips().alias("trips"))
    return counts.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy()))


def zone_pair_flows(gold: DataFrame) -> DataFrame:
    """Origin-destination matrix: trips, revenue and mean duration per directed pair."""
    return gold.groupBy("pickup_location_id", "dropoff_location_id").agg(
        _trips().alias("trips"), _revenue().alias("revenue"), F.avg("trip_duration").alias("avg_duration")
    )


def airport_trip_share(gold: DataFrame, zones: DataFrame) -> DataFrame:
    """Per (year, month) of pickup: trips, trips starting or ending in an airport
    service zone (exactly 'Airports'), and their share."""
    # The lookup is a small file, so Spark broadcasts it on its size statistics.
    a = zones.filter(F.col("service_zone") == F.lit("Airports")).select(F.col("LocationID").alias("_aid")).distinct()
    pu = a.select(F.col("_aid").alias("_pu_air"))
    do = a.select(F.col("_aid").alias("_do_air"))
    flagged = (
        gold.join(pu, gold["pickup_location_id"] == pu["_pu_air"], "left")
        .join(do, gold["dropoff_location_id"] == do["_do_air"], "left")
    )
    return (
        flagged.groupBy(F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month"))
        .agg(
            _trips().alias("trips"),
            F.count_if(F.col("_pu_air").isNotNull() | F.col("_do_air").isNotNull()).alias("airport_trips"),
        )
        .withColumn("airport_share", F.col("airport_trips") / F.col("trips"))
    )


def trip_duration_histogram(gold: DataFrame, width: int = 5) -> DataFrame:
    """Trips per ``width``-minute duration bucket (floor), negatives included, no cap."""
    bucket = (F.floor(F.col("trip_duration") / F.lit(width)) * F.lit(width)).cast("int")
    return gold.groupBy(bucket.alias("bucket_start")).agg(_trips().alias("trips"))


def weekday_hour_demand(gold: DataFrame) -> DataFrame:
    """Trips and mean passengers per (weekday Sunday=1, pickup hour)."""
    return gold.groupBy(F.dayofweek("pickup_datetime").alias("weekday"), "pickup_hour").agg(
        _trips().alias("trips"), F.avg("passenger_count").alias("avg_passengers")
    )


def borough_revenue_share(wide: DataFrame) -> DataFrame:
    """Revenue per pickup borough (NULL borough included) and its share of all revenue."""
    revenue = wide.groupBy("pickup_borough").agg(_revenue().alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())
    return revenue.withColumn("share", F.col("revenue").cast("double") / total.cast("double"))


def monthly_zone_rank(gold: DataFrame, top: int = 10) -> DataFrame:
    """Per (year, month), pickup zone IDs ranked by trips (ties share a rank); every
    zone of rank <= ``top`` is kept, so ties can give more than ``top`` rows."""
    counts = gold.groupBy(
        F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month"), "pickup_location_id"
    ).agg(_trips().alias("trips"))
    w = Window.partitionBy("year", "month").orderBy(F.desc("trips"))
    return counts.withColumn("rank", F.rank().over(w).cast("int")).filter(F.col("rank") <= top)


def month_over_month_revenue(gold: DataFrame) -> DataFrame:
    """Monthly revenue with the previous calendar month's revenue and percent change.
    The previous month is looked up by key, so a month without trips gives NULL."""
    monthly = gold.groupBy(
        F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month")
    ).agg(_revenue().alias("revenue")).withColumn("_k", F.col("year") * 12 + F.col("month") - 1)
    prev = monthly.select((F.col("_k") + 1).alias("_k"), F.col("revenue").alias("prev_revenue"))
    out = monthly.join(prev, "_k", "left")
    change = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        (F.col("revenue").cast("double") - F.col("prev_revenue").cast("double")) / F.col("prev_revenue").cast("double") * 100,
    )
    return out.select("year", "month", "revenue", "prev_revenue", change.alias("change_pct"))


def month_to_date_revenue(gold: DataFrame) -> DataFrame:
    """Daily revenue with the running total over dates of the same month."""
    daily = gold.groupBy(F.to_date("pickup_datetime").alias("pickup_date")).agg(_revenue().alias("day_revenue"))
    w = (
        Window.partitionBy(F.year("pickup_date"), F.month("pickup_date"))
        .orderBy("pickup_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("month_to_date", F.sum("day_revenue").over(w).cast(MONEY))


def revenue_rollup_borough_zone(wide: DataFrame) -> DataFrame:
    """Trips and revenue at zone, borough-subtotal and grand-total level (a rollup)."""
    rolled = wide.rollup("pickup_borough", "pickup_zone").agg(
        _trips().alias("trips"), _revenue().alias("revenue"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "zone").when(F.col("_g") == 1, "borough").otherwise("total")
    return rolled.select(level.alias("level"), "pickup_borough", "pickup_zone", "trips", "revenue")


def orphan_location_trips(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Per trip end and zone ID missing from the lookup: the number of silver trips.
    Trips are counted per (end, ID) first, then the small result is anti-joined."""
    ends = F.array(
        F.struct(F.lit("pickup").alias("trip_end"), F.col("pickup_location_id").alias("location_id")),
        F.struct(F.lit("dropoff").alias("trip_end"), F.col("dropoff_location_id").alias("location_id")),
    )
    counts = silver.select(F.inline(ends)).groupBy("trip_end", "location_id").agg(_trips().alias("trips"))
    known = zones.select(F.col("LocationID").alias("location_id"))
    return counts.join(known, "location_id", "left_anti").select("trip_end", "location_id", "trips")


def duplicate_line_report(raw: DataFrame) -> DataFrame:
    """Groups of raw lines equal in every column (NULL = NULL, NaN = NaN), with size.

    One grouping on all columns: each line is read and shuffled once, and a line repeated very
    often is already counted where it is read."""
    return raw.groupBy(*raw.columns).agg(_trips().alias("copies")).filter(F.col("copies") >= 2)


def dimension_key_check(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per table: rows, distinct non-NULL keys, keys on more than one row, NULL keys,
    and whether the key is unique and never NULL."""
    parts = []
    for name, (df, key) in tables.items():
        per_key = df.groupBy(F.col(key).alias("_k")).agg(_trips().alias("_n"))
        parts.append(
            per_key.agg(
                F.sum("_n").cast("long").alias("rows"),
                F.count("_k").alias("distinct_keys"),
                F.count_if(F.col("_k").isNotNull() & (F.col("_n") > 1)).alias("duplicate_keys"),
                F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumns(
        {"rows": F.coalesce("rows", F.lit(0)).cast("long"),
         "passed": (F.col("duplicate_keys") == 0) & (F.col("null_keys") == 0)}
    )


def tip_rate_by_payment(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Tips as a share of fares per payment label and pickup borough, over the raw
    lines that cleaning keeps (silver drops the tip column, so this reads the raw
    lines with the silver condition). Tips are recorded for card payments only,
    which this report makes visible. Amounts are exact sums of cents."""
    from triplake.functions.expressions import decode_labels
    from triplake.operators.cleaning import silver_keep_condition
    from triplake.schemas import PAYMENT_DEFAULT, PAYMENT_LABELS

    kept = raw.filter(silver_keep_condition(raw))
    boroughs = zones.select(F.col("LocationID").alias("PULocationID"), F.col("Borough").alias("pickup_borough"))
    labelled = kept.join(boroughs, "PULocationID", "left").withColumn(
        "payment_label", decode_labels("payment_type", PAYMENT_LABELS, PAYMENT_DEFAULT)
    )
    out = labelled.groupBy("payment_label", "pickup_borough").agg(
        _trips().alias("trips"),
        money_sum("fare_amount").alias("fares"),
        money_sum("tip_amount").alias("tips"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
    )
    return out.withColumn(
        "tip_rate", F.when(F.col("fares") != 0, F.col("tips").cast("double") / F.col("fares").cast("double"))
    )


def revenue_completeness(gold: DataFrame) -> DataFrame:
    """Per pickup month and landing month of gold rows with ``landed_at``: trips, revenue, the pickup
    month's revenue known by then and its share of all that ever landed (NULL when that is zero)."""
    pairs = gold.groupBy(
        F.date_format("pickup_datetime", "yyyy-MM").alias("pickup_month"), F.date_format("landed_at", "yyyy-MM").alias("landed_month")
    ).agg(_trips().alias("trips"), _revenue().alias("revenue"))
    month = Window.partitionBy("pickup_month")
    known = F.sum("revenue").over(month.orderBy("landed_month")).cast("double")
    total = F.sum("revenue").over(month).cast("double")
    return pairs.withColumns({"known_revenue": known, "known_share": F.when(total != 0, known / total)}).withColumn(
        "revenue", F.col("revenue").cast("double")
    )


def peak_active_trips(silver: DataFrame) -> DataFrame:
    """Per date, the most trips under way at one instant and the first instant with that number.

    Starts and ends are counted per instant, then summed up in two levels: within each minute, and
    over the minutes of a date on top of the trips carried over from earlier dates. So no task holds a
    whole date's trips. Dates that trips only pass through have their peak at midnight."""
    trips = silver.filter(F.col("dropoff_datetime") > F.col("pickup_datetime"))
    changes = F.explode(F.array(F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("change")), F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change"))))
    instants = trips.select(changes.alias("e")).groupBy("e.at").agg(F.sum("e.change").alias("change"))
    running = instants.withColumns({"date": F.to_date("at"), "minute": F.hour("at") * 60 + F.minute("at")})
    running = running.withColumn("active", F.sum("change").over(Window.partitionBy("date", "minute").orderBy("at")))
    # The least (-active, at) is the highest count and, among equals, the earliest instant.
    minutes = running.groupBy("date", "minute").agg(F.sum("change").alias("change"), F.min(F.struct((-F.col("active")).alias("low"), "at")).alias("peak"))
    before = Window.partitionBy("date").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("change").over(before), F.lit(0))
    dates = minutes.withColumn("low", F.col("peak.low") - earlier).groupBy("date").agg(
        F.sum("change").alias("change"), F.min(F.struct("low", "peak.at")).alias("peak")
    )
    order = Window.partitionBy().orderBy("date")  # one row for each date
    dates = dates.withColumns({"after": F.sum("change").over(order), "next": F.lead("date").over(order)})
    carried = F.col("after") - F.col("change")
    midnight = F.col("date").cast("timestamp_ntz")
    # Trips carried into the date count at midnight, unless some change at midnight itself.
    own = dates.select(
        "date", (carried - F.col("peak.low")).alias("later"), F.col("peak.at").alias("at"), carried.alias("carried"), midnight.alias("midnight")
    )
    first = instants.filter(F.col("at") == F.to_date("at").cast("timestamp_ntz")).select(F.to_date("at").alias("date"), F.col("change").alias("at_midnight"))
    own = own.join(first, "date", "left").withColumn("start", F.col("carried") + F.coalesce("at_midnight", F.lit(0)))
    from_start = F.col("start") >= F.col("later")
    own = own.select("date", F.greatest("start", "later").alias("peak_trips"), F.when(from_start, F.col("midnight")).otherwise(F.col("at")).alias("peak_at"))
    passed = dates.filter((F.col("after") > 0) & (F.datediff("next", "date") > 1)).select(
        F.explode(F.sequence(F.date_add("date", 1), F.date_sub("next", 1))).alias("date"), F.col("after").alias("peak_trips")
    )
    passed = passed.withColumn("peak_at", F.col("date").cast("timestamp_ntz"))
    return own.unionByName(passed).filter("peak_trips > 0").select(F.col("date").alias("active_date"), F.col("peak_trips").cast("long"), "peak_at")
