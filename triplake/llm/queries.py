"""Corpus jobs over a table folder, one function of (spark, data_dir) for each."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm import (
    chat,
    contamination,
    exact_copies,
    language,
    min_max_hash,
    near_copies,
    packing,
    personal_data,
    quality,
    token_counts,
    vector_codes,
    warc,
)
from triplake.llm.stored import broadcast_if_small, stored

SEQUENCE = 2048


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(doc_id: str = "doc_id"):
    """A third of all ids, by checksum, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed one training sequence."""
    counts = token_counts.count_tokens(table(spark, data_dir, "documents"), word_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents' words that occur in benchmark passages of 13 words, the items found, and those
    whose words stand close together in any order."""
    found = contamination.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), slop=contamination.SLOP)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
        F.array_join("near_items", ",").alias("near_items"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out third."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = quality.fit_quality(docs, labels.filter(~held_out()))
    scores = quality.score_quality(docs, model)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of at least 0.9 over runs of three words."""
    return near_copies.similar_documents(table(spark, data_dir, "documents"), size=3, threshold=(90, 100))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of at least 0.85 over runs of five words, and the one that stays."""
    return min_max_hash.near_duplicates(table(spark, data_dir, "documents"), size=5, threshold=(85, 100))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned outside the held-out third."""
    docs = table(spark, data_dir, "documents")
    model = language.fit_language(docs.filter(~held_out()))
    found = language.identify_language(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with identical texts and the one that stays."""
    found = exact_copies.copy_groups(table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces, packed into sequences of at most 2048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), word_tokenizer(), SEQUENCE)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record after a round trip through web archives."""
    pages = table(spark, data_dir, "pages")
    found = warc.read_archives(warc.write_archives(pages), payloads=False)
    kind = dict(pages.dtypes)["page_id"]
    return found.select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind)
    )


def repaired_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation's turns with repaired roles, rendered for training."""
    return chat.format_chats(table(spark, data_dir, "conversations"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the exact findings, and all spans."""
    docs = table(spark, data_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_field(docs))
    exact = F.filter("spans", lambda span: span["exact"])

    def count(kind: str):
        return F.size(F.filter(exact, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *map(count, personal_data.KINDS), F.sha2(listed(exact).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and errors of all vectors, the error of each label, and a digest of the codebooks."""
    codes, books = vector_codes.compress_vectors(table(spark, data_dir, "embeddings"), "vec_id", "embedding", keep=("label",))
    codes = stored(codes, "codes")
    labels = stored(codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "labels")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    found = codes.join(broadcast_if_small(labels), F.col("label").eqNullSafe(F.col("of_label")))
    return found.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
