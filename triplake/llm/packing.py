"""Packing tokenized documents into sequences of a fixed length with few of them.

Minimum bin slack: each sequence is started with the longest piece left and filled with the
combination of remaining lengths that comes closest to its end, found by subset-sum dynamic
programming on a bitset. Pieces of equal length are alike, so the plan is made on the counts of
each length, and a combination is used as often as the counts allow. The plan's size depends on
the sequence length and not on the number of documents. Pieces find their places from it by their
rank among those of equal length, which is counted task by task.
"""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.llm.stored import stored
from triplake.llm.text_bytes import slices
from triplake.llm.token_counts import byte_signs

KEPT_WORDS = 600_000
SIMPLE = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[!-&(-/:-@\[-`{-~]+")


class WordEncoder(dict):
    """Token ids (little-endian 32-bit) of words between ASCII white space, encoded when first met.

    Words made of lower-case Latin letters, digits and signs go straight to the library's
    byte-pair model, part by part; all others go through the whole tokenizer."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.model, self.signs, self.parts = self.library.model, byte_signs(), {}

    def _part(self, part: str) -> bytes:
        found = self.parts.get(part)
        if found is None:
            text = part if part.isascii() else "".join(self.signs[b] for b in part.encode())
            found = np.array([t.id for t in self.model.tokenize(text)], "<u4").tobytes()
            self.parts[part] = found
        return found

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        low = text.lower() if text.isascii() else text
        parts = SIMPLE.findall(low)
        if "<|" not in low and sum(map(len, parts)) == len(low):
            ids = b"".join(map(self._part, parts)) if len(parts) > 1 else self._part(low)
        else:
            ids = np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(parts) < 4:
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        if len(self) + len(self.parts) > KEPT_WORDS:
            self.clear()
            self.parts.clear()
        return b"".join(map(self.__getitem__, text.split()))


_ENCODERS: dict[str, WordEncoder] = {}


def token_pieces(docs: DataFrame, tokenizer: str, size: int = 2048, doc_id: str = "doc_id", text: str = "text", end_id: int = 0) -> DataFrame:
    """Each document's ids followed by ``end_id``, cut every ``size`` ids: ``id``, ``piece`` (from 0),
    ``start``, ``length``, ``ids_crc32``, and the piece's ``task`` and ``place`` among the task's pieces
    of its length. Null counts as empty, which leaves one piece with only the end."""

    def run(batches):
        encoder = _ENCODERS.get(tokenizer) or _ENCODERS.setdefault(tokenizer, WordEncoder(tokenizer))
        task, seen, last = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first, data, offsets in slices(batch.column(1)):
                raw, rows = data.tobytes(), []
                for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                    ids = encoder.encode(raw[a:b]) + last
                    for piece, start in enumerate(range(0, len(ids), 4 * size)):
                        part = ids[start : start + 4 * size]
                        length = len(part) // 4
                        rows.append((first + i, piece, start // 4, length, zlib.crc32(part), seen[length]))
                        seen[length] += 1
                owner, piece, start, length, crc, place = map(pa.array, zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(owner), piece.cast(pa.int32()), start, length, crc, pa.array(np.full(len(rows), task)), place],
                    ["id", "piece", "start", "length", "ids_crc32", "task", "place"],
                )

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, piece int, start long, length long, ids_crc32 long, task long, place long")


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths whose sum comes closest to ``room`` without passing it; ``counts`` has the available
    ones, longest first."""
    reached, steps, limit = 1, [], (1 << room + 1) - 1
    for length, count in counts.items():
        times = 1
        count = min(count, room // length)
        while count > 0 and not reached >> room:
            take = min(times, count)
            steps.append((reached, length, take))
            reached |= reached << length * take & limit
            count, times = count - take, times * 2
        if reached >> room:
            break
    total, chosen = reached.bit_length() - 1, []
    for before, length, take in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * take
            total -= length * take
    return chosen


def packing_plan(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go: (length, first rank, pieces, first sequence, offset). The pieces of a row go
    to consecutive sequences at the same offset."""
    left = {k: counts[k] for k in sorted(counts, reverse=True) if counts[k] > 0}
    used, plan, sequence = dict.fromkeys(left, 0), [], 0
    while left:
        longest = next(iter(left))
        rest = {k: n - (k == longest) for k, n in left.items() if k <= size - longest}
        lengths = [longest, *fullest(rest, size - longest)]
        times = min(left[k] // lengths.count(k) for k in set(lengths))
        offset = 0
        for k in lengths:
            plan.append((k, used[k], times, sequence, offset))
            used[k], left[k], offset = used[k] + times, left[k] - times, offset + k
            if not left[k]:
                del left[k]
        sequence += times
    return plan


def pack(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces. Sequences are filled without gaps from
    offset 0; an empty table gives an empty result."""
    tasks = stored(pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")), "lengths")
    counts = {r.length: r.n for r in tasks.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(packing_plan(counts, size), np.int64).reshape(-1, 5)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = tasks.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    shared = pieces.sparkSession.sparkContext.broadcast(plan)
    names = ["id", "piece", "start", "length", "ids_crc32"]

    def run(batches):
        plan = shared.value
        firsts = plan[:, 0] << 48 | plan[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            row = np.searchsorted(firsts, length << 48 | rank, "right") - 1
            places = [pa.array(plan[row, 3] + rank - plan[row, 1]), pa.array(plan[row, 4])]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), *places], [*names, "sequence_id", "offset"])

    ranked = pieces.join(bases, ["task", "length"]).select(*names, (F.col("place") + F.col("base")).alias("rank"))
    return ranked.mapInArrow(run, f"id {dict(pieces.dtypes)['id']}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize, cut and pack whole documents: one row per piece with its place."""
    pieces = stored(token_pieces(docs, tokenizer, size, doc_id, text), "pieces")
    return pack(pieces, size).withColumnRenamed("id", doc_id)
