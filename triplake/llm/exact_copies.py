"""Exact duplicate removal that survives very large groups of copies.

Texts are compared by SHA-256. A Misra-Gries summary (Spark's ``freqItems``) finds the
digests that may hold a large share of all rows; their exact winners and counts are
taken with partial aggregation and broadcast, so those rows are decided where they are
read and never meet in one task. All other digests are shuffled in the ordinary way,
after the tasks that read them have reduced each group to its winner and size.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.stored import broadcast_if_small, stored

DIGEST = "text_sha256"
SUPPORT = 0.001


def with_digest(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the lower-case hex SHA-256 of the whole text; null counts as empty."""
    return docs.withColumn(DIGEST, F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))


def group_winners(digests: DataFrame) -> DataFrame:
    """Winner and size of each group of equal digests with more than one row: ``keep_id``, ``keep_row``, ``group_size``.
    Groups of any size are reduced on the tasks that read them."""
    return (
        digests.groupBy(DIGEST)
        .agg(F.max(F.struct("copy_id", "row")).alias("best"), F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1")
        .select(DIGEST, F.col("best.copy_id").alias("keep_id"), F.col("best.row").alias("keep_row"), "group_size")
    )


def frequent_groups(digests: DataFrame, support: float = SUPPORT) -> DataFrame:
    """The groups that may hold more than ``support`` of all rows. The summary keeps at most
    1 / support digests, which bounds the result."""
    candidates = digests.stat.freqItems([DIGEST], support).select(F.explode(f"{DIGEST}_freqItems").alias(DIGEST))
    return group_winners(digests.join(F.broadcast(candidates), DIGEST))


def mark_copies(digests: DataFrame, support: float = SUPPORT) -> DataFrame:
    """Stored ``digests`` (``copy_id``, ``row``, digest) plus ``keep_id``, ``group_size`` and ``kept``.

    The winners of frequent digests are broadcast. Those of all others are found by partial
    aggregation and joined back, so no task sorts or holds a group."""
    frequent = F.broadcast(stored(frequent_groups(digests, support), "frequent"))
    others = digests.join(frequent, DIGEST, "left_anti")
    marked = others.join(stored(group_winners(others), "groups"), DIGEST, "left").unionByName(digests.join(frequent, DIGEST))
    return marked.select(
        "copy_id", DIGEST,
        F.when(F.col("group_size").isNull(), F.col("copy_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"),
    )


def _digests(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Each row's id and digest, stored under a row number that tells repeated rows apart."""
    rows = with_digest(docs.select(F.col(doc_id).alias("copy_id"), F.col(text).alias("copy_text")), "copy_text")
    return stored(rows.select("copy_id", DIGEST, F.monotonically_increasing_id().alias("row")), "digests")


def copy_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document, dropped ones too: id, digest, ``keep_id``, ``group_size``, ``kept``.

    In each group of equal texts exactly one row is kept: the one with the largest id; null ids
    lose to others, and of repeated rows with the winning id one stays. An empty table gives an
    empty result."""
    return mark_copies(_digests(docs, doc_id, text)).withColumnRenamed("copy_id", doc_id)


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one row left of each group of equal texts; columns unchanged.

    What to drop is decided on ids and digests alone. Texts are shuffled only where more ids of
    infrequent texts go than can be broadcast."""
    digests = _digests(docs, doc_id, text)
    frequent = F.broadcast(stored(frequent_groups(digests), "frequent").select(DIGEST, F.col("keep_id").alias("frequent_id"), F.lit(True).alias("frequent")))
    again = F.col("copy_id").eqNullSafe(F.col("keep_id"))
    losers = mark_copies(digests).filter(~F.col("kept")).select("copy_id", DIGEST, again.alias("again"))
    # Of frequent texts only repeats of the winning row are listed; the others are dropped by its id.
    listed = losers.join(frequent, DIGEST, "left").filter("again OR frequent IS NULL")
    listed = stored(listed.select(F.col("copy_id").alias("lost_id"), F.col(DIGEST).alias("lost_sha256"), "again").distinct(), "dropped")
    rows = with_digest(docs.select(F.struct("*").alias("document"), F.col(doc_id).alias("copy_id"), F.col(text).alias("copy_text")), "copy_text")
    rows = rows.drop("copy_text").join(frequent, DIGEST, "left").filter(F.col("frequent").isNull() | F.col("copy_id").eqNullSafe(F.col("frequent_id")))
    same = F.col("copy_id").eqNullSafe(F.col("lost_id")) & (F.col(DIGEST) == F.col("lost_sha256"))
    left = rows.join(broadcast_if_small(listed), same, "left_anti").select("document.*")
    repeats = listed.filter("again")
    if repeats.isEmpty():
        return left
    one_each = rows.join(broadcast_if_small(repeats), same).groupBy(DIGEST).agg(F.first("document").alias("document"))
    return left.unionByName(one_each.select("document.*"))
