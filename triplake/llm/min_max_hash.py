"""Near-duplicate documents by min-max hashing.

Each permutation of the shingle hashes gives two values of a set, its minimum and its maximum. For
two sets, either agrees with a probability equal to their Jaccard similarity, so half as many hash
evaluations fill a signature, and its estimate varies less. The values are cut into bands; documents
that agree in all values of a band are candidates.

Candidates are confirmed on their full shingle sets, so every link is exact. With the default of 34
bands of 6 values, two documents with a similarity of 0.85 miss each other in all bands about once in ten
million cases, and more similar ones less often. Bands with very many documents are compared in parts,
without a limit on their number (see ``set_groups``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.set_groups import connected_documents, fingerprint, parity_bitmap
from triplake.llm.stored import stored
from triplake.llm.text_bytes import mix, shingle_sets, slices

BANDS, BAND_VALUES = 34, 6


def min_max_values(sets: list[np.ndarray], permutations: int) -> np.ndarray:
    """A row for each set (none empty): its minima and then its maxima under the permutations."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    hashes = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    rng = np.random.default_rng(11)
    found = np.empty((2 * permutations, len(sets)), np.uint32)
    for k, (flip, factor) in enumerate(rng.integers(0, 1 << 32, (permutations, 2), dtype=np.uint32)):
        permuted = (hashes ^ flip) * (factor | np.uint32(1))
        permuted ^= permuted >> np.uint32(15)
        found[k] = np.minimum.reduceat(permuted, starts)
        found[permutations + k] = np.maximum.reduceat(permuted, starts)
    return found.T


def band_keys(values: np.ndarray, bands: int) -> np.ndarray:
    """A 64-bit key for every band of every signature; equal values in one band give equal keys."""
    parts = values.reshape(len(values), bands, -1).astype(np.uint64)
    keys = np.broadcast_to(mix(np.arange(1, bands + 1, dtype=np.uint64)), parts.shape[:2])
    for i in range(parts.shape[2]):
        keys = mix(keys ^ parts[:, :, i]) + np.uint64(i)
    return keys.view(np.int64)


def signatures(texts: DataFrame, size: int, bands: int, values: int) -> DataFrame:
    """Per row of ``id``, ``text`` the size of its shingle set, its fingerprint, parity bitmap and band keys."""
    if bands * values % 2:
        raise ValueError("bands times values must be even: each permutation gives two values")

    def run(batches):
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                sets = shingle_sets(data, offsets, size)
                full = [s for s in sets if len(s)]
                keys = iter(band_keys(min_max_values(full, bands * values // 2), bands)) if full else iter(())
                n = [len(s) for s in sets]
                prints = [fingerprint(s) if len(s) else None for s in sets]
                maps = [parity_bitmap(s) if len(s) else None for s in sets]
                own = [next(keys) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), pa.array(n, pa.int64()), pa.array(prints, pa.binary()), pa.array(maps, pa.binary()), pa.array(own, pa.list_(pa.int64()))],
                    ["id", "n", "print", "bitmap", "bands"],
                )

    return texts.mapInArrow(run, f"id {dict(texts.dtypes)['id']}, n long, print binary, bitmap binary, bands array<long>")


def _candidates(sets: DataFrame) -> DataFrame:
    """``lead``, ``id``: every set under the smallest id of each band key that it shares with others."""
    keys = sets.select("id", F.explode("bands").alias("key"))
    shared = stored(keys.groupBy("key").agg(F.min("id").alias("lead"), F.count(F.lit(1)).alias("sets")).filter("sets > 1").drop("sets"), "bands")
    return keys.join(shared, "key").select("lead", "id").distinct()


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, threshold: tuple[int, int] = (85, 100), bands: int = BANDS, values: int = BAND_VALUES
) -> DataFrame:
    """Per document ``n_shingles``, ``component_id`` (the smallest id that it reaches over links of a Jaccard
    similarity of at least ``threshold``) and ``kept`` (whether that id is its own).

    Words are runs without ASCII white space, A-Z lower-cased; a text with fewer than ``size`` words, but not
    none, is one shingle. Null and empty texts have no shingles, link with nothing and are kept. Rows with a null
    id get a null component and are kept; rows that repeat an id are one node. Other columns are ignored."""
    num, den = threshold
    if 2 * num < den:
        raise ValueError("near duplicates need a threshold of at least one half")
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    every = stored(signatures(texts, size, bands, values), "signatures")
    found = connected_documents(texts, every, _candidates, size, num, den)
    return found.select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"), F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept")
    )
