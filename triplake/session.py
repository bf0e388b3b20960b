"""Session settings and the shared folders jobs write to.

Jobs never pick a machine-local folder. Stored layers go under ``triplake.lake.dir``
when the session sets it, otherwise under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``). Lineage cuts use reliable ``checkpoint()`` into that
same shared folder, never ``localCheckpoint``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

LAKE_DIR_CONF = "triplake.lake.dir"

# Settings the library is designed for. AQE re-plans joins and shuffle sizes at
# run time and splits skewed join partitions (a single pickup zone or delivery can
# hold a large share of all lines). Shuffle partitions are sized by AQE from an
# advisory size, starting from a count high enough for the largest stage; scan
# splits of 256 MB keep a task's input well inside executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def apply_cluster_conf(spark: SparkSession, input_bytes: int, partition_bytes: int = 1 << 30) -> None:
    """Recommended settings plus an initial shuffle-partition count for an input of
    ``input_bytes``: one partition per ``partition_bytes`` of input (at least 200),
    which AQE then coalesces to the advisory size."""
    apply_recommended_conf(spark)
    spark.conf.set("spark.sql.shuffle.partitions", str(max(200, input_bytes // partition_bytes)))


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the session options the jobs rely on (runtime SQL options only)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session; raises if none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "No shared checkpoint folder: set spark.checkpoint.dir (or call "
        "SparkContext.setCheckpointDir) to a folder every executor can reach."
    )


def lake_root(spark: SparkSession) -> str:
    """Root folder for stored layers: ``triplake.lake.dir`` or ``<checkpoint dir>/triplake-lake``."""
    configured = spark.conf.get(LAKE_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/triplake-lake"


def job_lake_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A folder for one job over one input folder, so jobs do not overwrite each other."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{lake_root(spark)}/{job}/{tag}"


def job_database(job: str, data_dir: str) -> str:
    """A catalog database name for one job over one input folder."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:8]
    return f"triplake_{job}_{tag}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and return the stored copy.

    Used where a plan is reused by several actions or grows with each iteration.
    The checkpoint survives executor loss, unlike a local checkpoint.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
