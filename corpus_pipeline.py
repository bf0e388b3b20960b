"""The corpus pipeline: from raw documents to packed training sequences.

Each stage works on all documents that the one before kept, stored as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake.llm import contamination, exact_copies, near_copies, packing, quality
from triplake.llm.queries import SEQUENCE, held_out, table, word_tokenizer
from triplake.llm.stored import stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    labels = table(spark, sf_dir, "labels").filter(~held_out())
    return quality.keep_good(docs, quality.fit_quality(docs, labels))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with identical texts."""
    return exact_copies.drop_copies(docs)


def without_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by a similarity of 0.8 over runs of five words."""
    return near_copies.drop_similar(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark passages."""
    return contamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents' tokens into training sequences."""
    return packing.pack_documents(docs, word_tokenizer(), SEQUENCE)


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", without_copies),
    ("near dedup", without_similar),
    ("benchmark decontamination", without_benchmarks),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
