"""Exact set-similarity join over word shingles, answered through relations between sets.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold.
The result is the connected components of these links, without expanding groups of copies
into pairs:

1. Equal sets are merged first; one stands for all.
2. Shingles are ordered by how common they are, so that each set's prefix, which any linked
   set must share, holds its rarest ones. The prefixes form inverted lists. A list is cut
   into blocks by set size, and an entry enters only the blocks that its size can reach;
   blocks in which no entry stands early enough in its set to be matched are skipped.
3. Each block answers to its smallest id, the lead. Sets under one lead are compared in one
   place: first all with the lead; the overlaps of a set that resembles the lead are then
   derived from the lead's own answers and the few shingles in which the two differ. Sets
   that are already connected are not compared again.

How the sets under a lead are compared, also very many of them, is in ``set_groups``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.set_groups import connected_documents, fingerprint, needed_overlap, parity_bitmap, text_sets
from triplake.llm.stored import BROADCAST_ROWS, broadcast_if_small, stored

BUCKET_BITS = 20
CHUNK = 1 << 12
_LEVELS = np.array([1.5, 2, 4, 8, 16, 64, 256])


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def shingle_levels(texts: DataFrame, size: int) -> np.ndarray:
    """How common the shingles of each of 2^20 hash buckets are, from 0 (rare) to 7, counted
    over all documents. Only this table of fixed size reaches the driver. It orders the
    shingles; any order gives the same links."""

    def count(batches):
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for shingles in text_sets(batch, 0, size):
                total[_bucket(shingles)] += 1
        for chunk in range(len(total) // CHUNK):
            part = total[chunk * CHUNK : (chunk + 1) * CHUNK]
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([part.astype(np.uint32).tobytes()])], ["chunk", "counts"])

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CHUNK, np.int64)
        for batch in batches:
            for counts in batch.column(1):
                total += np.frombuffer(counts.as_buffer(), np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([total.tobytes()])], ["chunk", "counts"])

    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    schema = "chunk long, counts binary"
    for row in texts.mapInArrow(count, schema).groupBy("chunk").applyInArrow(add, schema).collect():
        counts[row.chunk * CHUNK : (row.chunk + 1) * CHUNK] = np.frombuffer(row.counts, np.int64)
    return np.searchsorted(_LEVELS, counts / max(counts.mean(), 4)).astype(np.uint8)


def _summaries(texts: DataFrame, size: int, num: int, den: int) -> DataFrame:
    """Per document its set's size, fingerprint, parity bitmap and prefix, rarest first. The
    lowest bit of a prefix entry tells whether it stands early enough to be matched by a set of
    at least this size."""
    levels = texts.sparkSession.sparkContext.broadcast(shingle_levels(texts.select("text"), size))

    def run(batches):
        for batch in batches:
            rows = []
            for s in text_sets(batch, 1, size):
                n = len(s)
                if not n:
                    rows.append((0, None, None, None))
                    continue
                order = np.sort((s >> np.uint64(3)) | (levels.value[_bucket(s)].astype(np.uint64) << np.uint64(61)))
                prefix = order[: n - -(-num * n // den) + 1] & ~np.uint64(1)
                prefix[: n - needed_overlap(n, n, num, den) + 1] |= np.uint64(1)
                rows.append((n, fingerprint(s), parity_bitmap(s), prefix.view(np.int64)))
            n, prints, maps, prefixes = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(prints, pa.binary()), pa.array(maps, pa.binary()), pa.array(prefixes, pa.list_(pa.int64()))],
                ["id", "n", "print", "bitmap", "prefix"],
            )

    return texts.mapInArrow(run, f"id {dict(texts.dtypes)['id']}, n long, print binary, bitmap binary, prefix array<long>")


def _leads(sets: DataFrame, num: int, den: int) -> DataFrame:
    """``lead``, ``id``: every set under the lead of each list block that it shares with others."""
    entry = F.col("entry")
    band = F.length(F.bin("n")) - 1
    reaches_lower = (F.col("n") * num < F.pow(F.lit(2), band) * den) & (band > 0)
    postings = sets.select("id", F.explode("prefix").alias("entry"), F.when(reaches_lower, F.array(band, band - 1)).otherwise(F.array(band)).alias("bands"))
    postings = postings.select("id", F.explode("bands").alias("band"), F.shiftrightunsigned(entry, 1).alias("shingle"), entry.bitwiseAND(1).alias("early"))
    blocks = postings.groupBy("shingle", "band").agg(F.min("id").alias("lead"), F.count(F.lit(1)).alias("sets"), F.max("early").alias("early"))
    blocks = stored(blocks.filter("sets > 1 and early = 1").drop("sets", "early"), "blocks")
    return postings.join(blocks, ["shingle", "band"]).select("lead", "id").distinct()


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, threshold: tuple[int, int] = (8, 10)) -> DataFrame:
    """Per document ``n_shingles`` and ``component_id``, the smallest id that it reaches over
    links of a Jaccard similarity of at least ``threshold`` (numerator, denominator).

    Words are runs without ASCII white space, A-Z lower-cased; a text with fewer than ``size``
    words, but not none, is one shingle. Null and empty texts have no shingles and link with
    nothing. Rows with a null id get a null component; rows that repeat an id are one node."""
    num, den = threshold
    if 2 * num < den:
        raise ValueError("similar documents need a threshold of at least one half")
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    every = stored(_summaries(texts, size, num, den), "summaries")
    found = connected_documents(texts, every, lambda sets: _leads(sets, num, den), size, num, den)
    return found.select(F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def drop_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, threshold: tuple[int, int] = (8, 10)) -> DataFrame:
    """The documents with one left of each component of similar ones, that with the smallest id.
    Columns are unchanged; rows with a null id or without words stay."""
    found = similar_documents(docs, doc_id, text, size, threshold)
    others = stored(found.filter(F.col("component_id") != F.col(doc_id)).select(F.col(doc_id).alias("other_id")).distinct(), "similar")
    return docs.join(broadcast_if_small(others, BROADCAST_ROWS), docs[doc_id] == others["other_id"], "left_anti")
