"""Where vehicles are and how well they are used: shared rides, balances of zones, delays by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions.expressions import clock_hour
from triplake.operators.ranges import running_totals

PAIR = ("pickup_location_id", "dropoff_location_id")


def shared_ride_potential(silver: DataFrame) -> DataFrame:
    """Per directed pair of zones: trips, those under way at the same time as another one, and pairs of such trips.

    Trips run from pickup up to, not including, drop-off; rows that repeat all columns count once. Pairs are counted
    without forming them: each trip meets those that are under way when it starts. A trip is alone if none is, and the
    next thing to happen between its zones is its own end. Both are counted within each day from the starts and ends in
    order, so a busy pair is spread over tasks; trips under way at midnight are then carried over, one row for each day."""
    trips = silver.dropna(subset=list(PAIR)).filter("dropoff_datetime > pickup_datetime").distinct()
    starts, ends = (F.struct(F.col(c).alias("at"), F.lit(change).alias("change")) for c, change in (("pickup_datetime", 1), ("dropoff_datetime", -1)))
    moves = trips.select(*PAIR, F.inline(F.array(starts, ends))).withColumn("day", F.to_date("at"))

    # ``under_way`` is the number of running trips before each move, less those at midnight. Ends come before starts at the
    # same instant. Where no trip runs at some time of the day, the lowest number stands for none.
    day, before = Window.partitionBy(*PAIR, "day"), (Window.unboundedPreceding, -1)
    inside = day.orderBy("at", "change")
    moves = moves.withColumns({"under_way": F.coalesce(F.sum("change").over(inside.rowsBetween(*before)), F.lit(0)), "next": F.lead("change").over(inside)})
    moves = moves.withColumn("lowest", F.min("under_way").over(day))
    start = F.col("change") == 1
    days = moves.groupBy(*PAIR, "day").agg(
        F.count_if(start).alias("trips"),
        F.sum("change").alias("change"),
        F.sum(F.when(start, F.col("under_way"))).alias("met"),
        F.min("under_way").alias("lowest"),
        F.count_if(start & (F.col("next") == -1) & (F.col("under_way") == F.col("lowest"))).alias("alone"),
        F.min(F.struct("at", "change"))["change"].alias("first_change"),
        F.max(F.when(start & F.col("next").isNull(), F.col("under_way"))).alias("last_start"),
    )

    in_order = Window.partitionBy(*PAIR).orderBy("day")
    days = days.withColumns({"carried": F.coalesce(F.sum("change").over(in_order.rowsBetween(*before)), F.lit(0)), "next": F.lead("first_change").over(in_order)})
    alone = F.when(F.col("lowest") + F.col("carried") == 0, F.col("alone")).otherwise(0)
    alone_at_midnight = F.when((F.col("last_start") + F.col("carried") == 0) & (F.col("next") == -1), 1).otherwise(0)
    return days.groupBy(*PAIR).agg(
        F.sum("trips").alias("trips"),
        F.sum(F.col("trips") - alone - alone_at_midnight).alias("shareable_trips"),
        F.sum(F.coalesce("met", F.lit(0)) + F.col("carried") * F.col("trips")).alias("overlapping_pairs"),
    )


def zone_vehicle_balance(gold: DataFrame) -> DataFrame:
    """Per zone and clock hour: trips leaving and arriving, and arrivals minus departures since the zone's first hour."""
    none, one = F.lit(0), F.lit(1)
    moves = F.array(
        F.struct(F.col("pickup_location_id").alias("location_id"), clock_hour("pickup_datetime").alias("hour_start"), one.alias("out"), none.alias("in")),
        F.struct(F.col("dropoff_location_id").alias("location_id"), clock_hour("dropoff_datetime").alias("hour_start"), none.alias("out"), one.alias("in")),
    )
    hours = gold.select(F.inline(moves)).groupBy("location_id", "hour_start").agg(F.sum("out").alias("departures"), F.sum("in").alias("arrivals"))
    balance = F.sum(F.col("arrivals") - F.col("departures")).over(Window.partitionBy("location_id").orderBy("hour_start"))
    return hours.withColumn("balance", balance)


def congestion_delay_by_hour(gold: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup borough and hour of day: trips, the exact median of their minutes per mile, and that median as a multiple
    of the borough's lowest. Trips that end no later than they start, or have an infinite distance, are left out."""
    minutes = F.expr("CAST(CAST(dropoff_datetime - pickup_datetime AS INTERVAL SECOND) AS DECIMAL(18, 6))").cast("double") / 60
    trips = gold.filter((F.col("dropoff_datetime") > F.col("pickup_datetime")) & (F.col("trip_distance") < float("inf")))
    boroughs = zones.select(F.col("LocationID").alias("pickup_location_id"), F.col("Borough").alias("pickup_borough"))
    paces = trips.select("pickup_location_id", "pickup_hour", (minutes / F.col("trip_distance")).alias("pace")).join(boroughs, "pickup_location_id", "left")
    key = ["pickup_borough", "pickup_hour"]
    ranked = running_totals(paces.groupBy(*key, "pace").agg(F.count(F.lit(1)).alias("trips")), key, "pace", "trips")
    # The two middle trips; the same one where their number is odd.
    middle = [F.min(F.when(2 * F.col("running") >= F.col("total") + more, F.col("pace"))) for more in (0, 1)]
    medians = ranked.groupBy(*key).agg(F.max("total").alias("trips"), ((middle[0] + middle[1]) / 2).alias("median_pace"))
    return medians.withColumn("delay", F.col("median_pace") / F.min("median_pace").over(Window.partitionBy("pickup_borough")))
