"""The ten business reports, kept up to date as deliveries land.

What each delivery adds to the reports' measures is stored once, a few hundred rows for each. The reports add up the
measures of the deliveries that count, so an update reads no earlier trip line, and a copy of a file that another
one replaces leaves the reports with all of its trips."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triplake.operators.cleaning import silver_with_file
from triplake.operators.deliveries import kept_copies, lines_per_file
from triplake.operators.dimensional import label_gold
from triplake.operators.enrich import to_gold
from triplake.operators.reports import add_measures, finish_reports, report_measures
from triplake.session import cut_lineage
from triplake.streaming.deliveries import BATCH_COLUMN, batch_path, follow_deliveries, write_batch


def update_reports(
    spark: SparkSession, landing_dir: str, files: Callable[[], DataFrame], zones: DataFrame, out_dir: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery | None:
    """Bring the reports under ``out_dir`` up to date after each batch of deliveries. ``files`` reads the log of delivered files,
    with the name and checksum that copies share."""

    def process(lines: DataFrame, batch_id: int) -> None:
        wide = label_gold(to_gold(silver_with_file(lines), keep=["file_id"]), zones, keep=["file_id"])
        write_batch(report_measures(wide, by=("file_id",)), f"{out_dir}/measures", batch_id)
        write_batch(lines_per_file(lines), f"{out_dir}/lines", batch_id)
        write_batch(current_reports(spark, out_dir, files(), batch_id), f"{out_dir}/reports", batch_id)

    return follow_deliveries(spark, landing_dir, checkpoint_dir, process, interval)


def current_reports(spark: SparkSession, out_dir: str, files: DataFrame, last_batch: int) -> DataFrame:
    """The reports over all deliveries up to a batch, with one copy of each file. A delivery announced again counts as it last was."""
    landed = spark.read.parquet(f"{out_dir}/lines").filter(F.col(BATCH_COLUMN) <= last_batch)
    newest = F.row_number().over(Window.partitionBy("file_id").orderBy(F.desc(BATCH_COLUMN)))
    landed = cut_lineage(landed.withColumn("newest", newest).filter("newest = 1").drop("newest"))
    copies = kept_copies(landed.select("file_id", "lines"), files.join(landed, "file_id", "left_semi"))
    counted = landed.join(copies.filter(~F.col("keep")), "file_id", "left_anti").select("file_id", BATCH_COLUMN)
    measures = spark.read.parquet(f"{out_dir}/measures").join(counted, ["file_id", BATCH_COLUMN], "left_semi")
    return finish_reports(cut_lineage(add_measures(measures)))


def read_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """The reports as of the last batch."""
    last = spark.read.parquet(f"{out_dir}/lines").agg(F.max(BATCH_COLUMN)).first()[0]
    return spark.read.parquet(batch_path(f"{out_dir}/reports", last))
