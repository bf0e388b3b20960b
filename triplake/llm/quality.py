"""Document quality by regularised quadratic discriminant analysis.

A document is described by transformed statistics of its whole text: shares of character
kinds, word lengths, and how often words, word runs and lines repeat. Each class is a Gaussian
whose covariance is shrunk towards the classes' common one and its diagonal. The score is the
logistic function of the difference of the two log densities, each computed from a Mahalanobis
distance with a Cholesky factor that is inverted once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.stored import stored
from triplake.llm.text_bytes import BLANK, mix, slices, word_hashes

STATISTICS = (
    "log words", "log mean word length", "spread of word lengths", "capital share", "digit share", "sign share",
    "beyond ASCII", "log words a line", "distinct word share", "commonest word share", "distinct run share",
    "repeated line share", "words with signs inside", "capital words",
)
_KINDS = np.zeros((256, 4), bool)
_KINDS[65:91, 0] = True
_KINDS[48:58, 1] = True
_KINDS[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,"], 2] = True
_KINDS[128:, 3] = True


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.float64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[offsets])


def _repeats(values: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row the number of distinct values and the count of the commonest one."""
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    heads = np.flatnonzero(new)
    most = np.zeros(n)
    np.maximum.at(most, rows[heads], np.diff(np.append(heads, len(values))))
    return np.bincount(rows[heads], minlength=n), most


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of transformed statistics per text; all are finite, also for empty texts."""
    n, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
    words, before = word_hashes(data, offsets)
    count = np.diff(before)
    some = np.maximum(count, 1)
    owner = np.repeat(np.arange(n), count)
    inside = ~BLANK[data]
    letters = _sums(inside, offsets)
    kinds = np.stack([_sums(_KINDS[data, k], offsets) for k in range(4)], 1) / np.maximum(letters, 1)[:, None]
    line = data == 10
    lines = _sums(line, offsets) + 1
    distinct, most = _repeats(words, owner, n)
    runs = mix(mix(words[:-2] + np.uint64(1)) + mix(words[1:-1]) * np.uint64(3) + words[2:]) if len(words) > 2 else words[:0]
    same = owner[: len(runs)] == owner[2 : 2 + len(runs)]
    distinct_runs, _ = _repeats(runs[same], owner[: len(runs)][same], n)
    # A line's hash is the sum of its words' hashes, each scrambled with its place in the line.
    starts = np.flatnonzero(np.concatenate([[False], line])[: len(data)]) if len(data) else np.zeros(0, np.int64)
    line_starts = np.unique(np.concatenate([offsets[:-1][offsets[:-1] < len(data)], starts])).astype(np.int64)
    powers = mix(np.arange(len(data), dtype=np.uint64) - np.repeat(line_starts, np.diff(np.append(line_starts, len(data)))).astype(np.uint64))
    hashes = np.add.reduceat(powers * (data.astype(np.uint64) + np.uint64(1)) * ~line, line_starts) if len(line_starts) else np.zeros(0, np.uint64)
    holder = np.searchsorted(offsets, line_starts, "right") - 1
    distinct_lines, _ = _repeats(hashes, holder, n)
    line_count = np.maximum(np.bincount(holder, minlength=n), 1)
    first = np.ones(len(data), bool)
    first[1:] = ~inside[:-1]
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    first &= inside
    capitals = _sums(first & _KINDS[data, 0], offsets) / some
    follows_sign = np.zeros(len(data), bool)
    follows_sign[1:] = _KINDS[data[:-1], 2] & _KINDS[data[1:], 2]
    mean = letters / some
    place = np.flatnonzero(first)
    lengths = np.add.reduceat(inside.astype(np.float64), place) if len(place) else np.zeros(0)
    squares = np.bincount(owner, lengths**2, n) / some
    spread = np.sqrt(np.maximum(squares - mean**2, 0)) / np.maximum(mean, 1)
    root = np.sqrt
    return np.stack([
        np.log1p(count), np.log1p(mean), np.log1p(spread), root(kinds[:, 0]), root(kinds[:, 1]), root(kinds[:, 2]), root(kinds[:, 3]),
        np.log1p(count / lines), distinct / some**0.85, root(most / some), distinct_runs / np.maximum(count - 2, 1),
        root(1 - distinct_lines / line_count), root(_sums(follows_sign, offsets) / size), root(capitals),
    ], 1)


@dataclass
class Discriminant:
    """Two Gaussians with cached inverse Cholesky factors; class 1 is good quality."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, own: float = 0.8, ridge: float = 0.02) -> "Discriminant":
        """``own`` is the weight of a class's own covariance against the common one, ``ridge`` that
        of the diagonal. With a class missing, every score is the other one's share."""
        centre = x.mean(0)
        means = np.stack([x[y == k].mean(0) if (y == k).any() else centre for k in (0, 1)])
        spread = [np.cov(x[y == k].T, bias=True) if (y == k).sum() > 1 else np.cov(x.T, bias=True) for k in (0, 1)]
        share = np.clip([np.mean(y == 0), np.mean(y == 1)], 1e-3, 1)
        common = share[0] * spread[0] + share[1] * spread[1]
        factors, constants = [], []
        for k in (0, 1):
            covariance = own * spread[k] + (1 - own) * common
            covariance = (1 - ridge) * covariance + ridge * np.diag(np.diag(common)) + 1e-6 * np.eye(len(centre))
            factor = np.linalg.cholesky(covariance)
            factors.append(np.linalg.inv(factor))
            constants.append(np.log(share[k]) - np.log(np.diag(factor)).sum())
        return cls(means, np.stack(factors), np.array(constants))

    def score(self, x: np.ndarray) -> np.ndarray:
        """How likely class 1 is, from 0 to 1."""
        density = [c - 0.5 * (((x - m) @ f.T) ** 2).sum(1) for m, f, c in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(-np.clip(density[1] - density[0], -30, 30)))


def sampled(rows: DataFrame, by: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, the same ones in every run: those with the smallest hashes."""
    return rows.orderBy(F.xxhash64(by), by).limit(limit)


def _measured(rows: DataFrame) -> DataFrame:
    """``id``, ``quality`` and the statistics of ``text``."""

    def run(batches):
        for batch in batches:
            for first, data, offsets in slices(batch.column(2)):
                x = statistics(data, offsets)
                part = [batch.column(i).slice(first, len(x)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*part, pa.array(list(x), pa.list_(pa.float64()))], ["id", "quality", "x"])

    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, quality int, x array<double>")


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality", limit: int = 20_000) -> Discriminant:
    """Fit on at most ``limit`` labelled documents (labels 0 and 1; others and nulls are left out).

    The sample does not depend on the documents' order; only its statistics reach the driver.
    Without labelled documents every score is 0.5."""
    chosen = labels.filter(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("quality"))
    chosen = F.broadcast(stored(sampled(chosen, "id", limit), "labelled"))
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(chosen, "id").select("id", "quality", "text")
    found = _measured(rows).orderBy("id").collect()
    if not found:
        size = len(STATISTICS)
        return Discriminant(np.zeros((2, size)), np.zeros((2, size, size)), np.zeros(2))
    return Discriminant.fit(np.array([r.x for r in found]), np.array([r.quality for r in found]))


def score_quality(docs: DataFrame, model: Discriminant, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its id and ``score``, how likely its quality is good, from 0 to 1. Null counts
    as empty; empty texts are scored like others."""

    def run(batches):
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                score = model.score(statistics(data, offsets))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(score)), pa.array(score)], ["id", "score"])

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, score double").withColumnRenamed("id", doc_id)


def keep_good(docs: DataFrame, model: Discriminant, text: str = "text", least: float = 0.5) -> DataFrame:
    """The documents that score at least ``least``; columns unchanged. Rows are judged where they
    are read and not shuffled."""
    names = docs.columns

    def run(batches):
        for batch in batches:
            keep = [model.score(statistics(data, offsets)) >= least for _, data, offsets in slices(batch.column(names.index(text)))]
            if keep:
                yield batch.filter(pa.array(np.concatenate(keep)))

    return docs.mapInArrow(run, docs.schema)
