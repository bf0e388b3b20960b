"""Language identification with averaged hashed subword embeddings.

Every run of three and of four bytes of the whole text is hashed to a bucket that has an
embedding. A linear softmax reads the mean of a text's embeddings. Both are trained by
stochastic gradient descent on a bounded sample with the same share for each language. Since
the layer is linear, buckets are multiplied with it once after training, and prediction only
averages the buckets' class scores. A temperature fitted on documents kept out of the descent
calibrates the probabilities, and with them the level below which a prediction is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.llm.stored import stored
from triplake.llm.text_bytes import BLANK, slices

BUCKET_BITS = 14
UNKNOWN = "und"
_SMALL = np.arange(256, dtype=np.uint32)
_SMALL[65:91] += 32
_SMALL[BLANK] = 32
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


def subwords(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For runs of three and four bytes: their buckets, and the number of runs before each row."""
    small = _SMALL[data]
    found = []
    for size in (3, 4):
        count = max(0, len(small) - size + 1)
        code = np.full(count, size, np.uint32)
        for i in range(size):
            code = (code ^ small[i : i + count]) * np.uint32(0x01000193)
        code ^= code >> np.uint32(15)
        own = np.ones(count, bool)  # runs that reach into the next row are left out
        for cut in range(1, size):
            at = offsets[1:-1] - cut
            own[at[(at >= 0) & (at < count)]] = False
        before = np.concatenate([[0], np.cumsum(own)])[np.minimum(offsets, count)]
        found.append(((code & np.uint32((1 << BUCKET_BITS) - 1))[own].astype(np.int64), before))
    return found


@dataclass
class LanguageModel:
    """Class scores of each bucket, the bias, and the calibrated temperature and rejection level."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language's number and its probability for each text."""
        total, count = np.zeros((len(offsets) - 1, len(self.languages))), np.zeros(len(offsets) - 1)
        for buckets, before in subwords(data, offsets):
            count += np.diff(before)
            for k in range(len(self.languages)):
                sums = np.concatenate([[0.0], np.cumsum(self.scores[k, buckets], dtype=np.float64)])
                total[:, k] += np.diff(sums[before])
        chance = _softmax((total / np.maximum(count, 1)[:, None] + self.bias) / self.temperature)
        return chance.argmax(1), chance.max(1)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(bags: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, languages: list[str], width: int = 16, epochs: int = 6, rate: float = 0.5, precision: float = 0.95, seed: int = 1) -> LanguageModel:
    """Stochastic gradient descent over bags of (bucket, weight), in small batches. Every fifth bag
    is kept out for the temperature and for the lowest level at which accepted predictions
    reach ``precision``."""
    random = np.random.default_rng(seed)
    embedding = random.normal(0, 0.1, (1 << BUCKET_BITS, width))
    layer, bias = random.normal(0, 0.3, (width, len(languages))), np.zeros(len(languages))
    out = np.arange(len(bags)) % 5 == 4 if len(bags) >= 50 else np.zeros(len(bags), bool)
    inside = np.flatnonzero(~out)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(random.permutation(inside), max(1, len(inside) // 16)):
            means = np.stack([bags[i][1] @ embedding[bags[i][0]] for i in batch])
            error = _softmax(means @ layer + bias)
            error[np.arange(len(batch)), y[batch]] -= 1
            back = error @ layer.T
            layer -= step * means.T @ error / len(batch)
            bias -= step * error.mean(0)
            for i, gradient in zip(batch, back):
                buckets, weights = bags[i]
                # Scaled by the weights' size, so that long and short texts move the buckets alike.
                embedding[buckets] -= step * np.outer(weights / max((weights**2).sum(), 1e-9) * 0.1, gradient)
    model = LanguageModel(languages, np.ascontiguousarray((embedding @ layer).T), bias)
    held = np.flatnonzero(out) if out.any() else inside
    logits = np.stack([model.scores[:, b] @ w + bias for b, w in (bags[i] for i in held)])
    right = np.arange(len(held)), y[held]
    model.temperature = float(min(np.geomspace(0.05, 20, 60), key=lambda t: -np.log(_softmax(logits / t)[right] + 1e-12).mean()))
    chance = _softmax(logits / model.temperature)
    order = np.argsort(-chance.max(1))
    correct = np.cumsum((chance.argmax(1) == y[held])[order]) / np.arange(1, len(held) + 1)
    enough = np.flatnonzero(correct >= precision)
    model.reject_below = float(chance.max(1)[order][enough[-1]]) if len(enough) else 1.0
    return model


def fit_language(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", limit: int = 2_000) -> LanguageModel:
    """Learn from at most ``limit`` documents, evenly by language (rounded up for each); rows with a
    null language or text are left out. When none is left, every text is ``und``."""
    rows = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([UNKNOWN], np.zeros((1, 1 << BUCKET_BITS)), np.zeros(1), reject_below=2.0)
    most = -(-limit // len(sizes))
    # About twice the rows needed are ranked; the text tells rows without an id apart.
    shares = F.create_map(*(F.lit(v) for k, n in sizes.items() for v in (k, min(1.0, 2 * most / n))))
    place = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 30)) / float(1 << 30)
    ranked = rows.withColumn("place", place).filter(F.col("place") <= shares[F.col("lang")])
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("place", "id", "text")))
    chosen = stored(ranked.filter(F.col("rank") <= most).select("id", "lang", "text"), "sample")

    def run(batches):
        for batch in batches:
            for first, data, offsets in slices(batch.column(2)):
                found, bags = subwords(data, offsets), []
                for i in range(len(offsets) - 1):
                    total = sum(np.bincount(b[n[i] : n[i + 1]], minlength=1 << BUCKET_BITS) for b, n in found)
                    used = np.flatnonzero(total)
                    bags.append((used.astype(np.uint16).tobytes(), (total[used] / max(total.sum(), 1)).astype(np.float32).tobytes()))
                part = [batch.column(i).slice(first, len(bags)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*part, *(pa.array(x, pa.binary()) for x in zip(*bags))], ["id", "lang", "buckets", "weights"])

    schema = f"id {dict(rows.dtypes)['id']}, lang string, buckets binary, weights binary"
    # Of a language with very few documents the hash may pick none; it then stays unknown.
    found = sorted(chosen.mapInArrow(run, schema).collect(), key=lambda r: (r.id is None, r.id, r.lang, r.buckets))
    languages = sorted({r.lang for r in found})
    bags = [(np.frombuffer(r.buckets, np.uint16).astype(np.int64), np.frombuffer(r.weights, np.float32).astype(np.float64)) for r in found]
    return train(bags, np.array([languages.index(r.lang) for r in found]), languages)


def _has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    count = np.concatenate([[0], np.cumsum(_LETTER[data])])
    found = np.diff(count[offsets]) > 0
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)):
        found[i] = any(c.isalpha() for c in data[offsets[i] : offsets[i + 1]].tobytes().decode())
    return found


def identify_language(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its id, ``lang_pred``, ``score`` (the calibrated probability, 0 to 1) and
    ``accepted`` (the score reaches the rejection level). Null texts and texts without a letter
    are ``und`` with score 0."""

    def run(batches):
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                best, chance = model.predict(data, offsets)
                letters = _has_letter(data, offsets)
                best, chance = np.where(letters, best, len(model.languages)), np.where(letters, chance, 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(best)), pa.array(names[best], pa.string()), pa.array(chance), pa.array(letters & (chance >= model.reject_below))],
                    ["id", "lang_pred", "score", "accepted"],
                )

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, lang_pred string, score double, accepted boolean").withColumnRenamed("id", doc_id)
