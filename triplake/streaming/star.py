"""Incremental star schema: each landed delivery upserts dimension members and
appends its facts, so the star always equals a full rebuild over what has landed.

Every table is a folder with one sub-folder per micro-batch. Batch ``n`` writes
only keys not present in batches before ``n`` (an upsert of immutable members)
and its own facts, with overwrite, so a batch replayed after a failure replaces
exactly its own output and never duplicates keys or facts.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triplake.operators import dimensional
from triplake.operators.cleaning import silver_with_file
from triplake.operators.enrich import to_gold
from triplake.streaming.deliveries import earlier_batches, follow_deliveries, read_batches, write_batch

DIMENSION_KEYS = {
    "dim_payment": "payment_type_id",
    "dim_date": "date_id",
    "dim_location": "location_id",
    "dim_vendor": "vendor_id",
    "dim_ratecode": "ratecode_id",
}


def update_star(
    spark: SparkSession,
    landing_dir: str,
    zones: DataFrame,
    star_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery | None:
    """Clean and enrich each delivery, merge its new dimension members and append
    its facts with new unique trip ids."""

    def process(lines: DataFrame, batch_id: int) -> None:
        gold = to_gold(silver_with_file(lines).drop("file_id")).persist()
        new_members = dimensional.star_dimensions(gold, zones)

        def upsert(name: str) -> None:
            key = DIMENSION_KEYS[name]
            members = new_members[name]
            seen = earlier_batches(spark, f"{star_dir}/{name}", batch_id)
            if seen is not None:
                members = members.join(seen.select(key), key, "left_anti")
            write_batch(members, f"{star_dir}/{name}", batch_id)

        def append_facts() -> None:
            # Ids continue after the highest one of earlier batches, so they are unique
            # whatever the number of partitions; a replayed batch gets its range again.
            earlier = earlier_batches(spark, f"{star_dir}/facts_trip", batch_id)
            highest = earlier.agg(F.max("trip_id")).first()[0] if earlier is not None else None
            first = 0 if highest is None else highest + 1
            fact = dimensional.fact_trips(gold).withColumn("trip_id", F.col("trip_id") + F.lit(first).cast("long"))
            write_batch(fact, f"{star_dir}/facts_trip", batch_id)

        # The five upserts and the fact append are independent jobs over the cached
        # batch; they run concurrently and all must succeed before the batch commits.
        with ThreadPoolExecutor(max_workers=len(new_members) + 1) as pool:
            futures = [pool.submit(upsert, name) for name in new_members] + [pool.submit(append_facts)]
            for f in futures:
                f.result()
        gold.unpersist()

    return follow_deliveries(spark, landing_dir, checkpoint_dir, process, interval)


def read_star_table(spark: SparkSession, star_dir: str, name: str) -> DataFrame:
    return read_batches(spark, f"{star_dir}/{name}")


def read_wide(spark: SparkSession, star_dir: str) -> DataFrame:
    """The wide table over the incrementally maintained star."""
    t = {name: read_star_table(spark, star_dir, name) for name in list(DIMENSION_KEYS) + ["facts_trip"]}
    return dimensional.trip_analytics(
        t["facts_trip"], t["dim_date"], t["dim_location"], t["dim_vendor"], t["dim_ratecode"], t["dim_payment"]
    )
