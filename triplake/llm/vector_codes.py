"""Compression of vectors into short codes, with codebooks trained by Lloyd's rounds over cover trees.

Vectors are cut into equal consecutive parts. Each part position has a codebook; a vector's code is
the number of the nearest entry for each of its parts. Components are scaled to integers, so sums and
distances are exact and the result does not depend on how Spark splits the rows.

Every task builds cover trees of the vectors it holds, one for each part position, once for all rounds.
A node covers a ball of points that lie next to each other in the tree's order. If the nearest entry
to its centre is nearer than any other by more than the ball's diameter, the triangle inequality gives
the whole subtree to that entry, and the difference of two cumulative sums is what it adds to the entry's
mean. Only ambiguous nodes descend, at last to exact comparisons of single points.

Between tasks go sums and counts for each entry, so only codebooks reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.stored import stored

TREE_VECTORS = 1 << 14
TREES_A_FILE = 16
LARGEST = 1 << 27
_LEAF, _CHILDREN, _DEPTH = 8, 64, 40
_BLOCK = 1 << 15


@dataclass
class Forest:
    """Cover trees of the parts of some vectors, one tree for each part position.

    ``points`` (part, place, component) are in tree order and ``order`` (part, place) tells whose they are. Node
    ``i`` covers places ``start[i]`` to ``end[i]`` of part ``part[i]``; its centre is the first of them, the others are
    within ``radius[i]``, and its children are the nodes ``child[i]`` to ``child_end[i]`` (none for a leaf)."""

    points: np.ndarray
    order: np.ndarray
    part: np.ndarray
    start: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    child_end: np.ndarray

    FIELDS = {"points": np.int32, "order": np.int32, "part": np.int32, "start": np.int32, "end": np.int32, "radius": np.float64, "child": np.int32, "child_end": np.int32}

    def to_row(self) -> dict[str, bytes]:
        return {name: np.ascontiguousarray(getattr(self, name), kind).tobytes() for name, kind in self.FIELDS.items()}

    @classmethod
    def from_row(cls, row: dict[str, bytes], parts: int) -> Forest:
        found = cls(**{name: np.frombuffer(row[name], kind) for name, kind in cls.FIELDS.items()})
        found.order = found.order.reshape(parts, -1)
        found.points = found.points.reshape(*found.order.shape, -1)
        return found


def _firsts(groups: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))


def build_forest(vectors: np.ndarray, parts: int) -> Forest:
    """Cover trees of integer vectors (a row each), level by level for all parts at once.

    A node's children are centres more than half its radius apart that cover it within that distance. Where more than
    ``_CHILDREN`` are needed, as in many dimensions, the remaining points go to the nearest of them."""
    count, width = len(vectors), vectors.shape[1] // parts
    points = np.ascontiguousarray(vectors.reshape(count, parts, width).transpose(1, 0, 2).reshape(parts * count, width), np.int64)
    order = np.arange(parts * count)
    start, end = np.arange(parts) * count, np.arange(1, parts + 1) * count
    levels, first_node = [], 0
    for depth in range(_DEPTH):
        size = end - start
        member = np.repeat(np.arange(len(start)), size)
        place = np.repeat(start - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(len(member))
        far = ((points[order[place]] - points[order[start]][member]) ** 2).sum(1)
        radius2 = np.maximum.reduceat(far, np.cumsum(size) - size)
        split = (radius2 > 0) & (size > _LEAF) & (depth < _DEPTH - 1)
        node = {"start": start, "end": end, "radius": np.sqrt(radius2.astype(np.float64)), "child": np.zeros(len(start), np.int64), "child_end": np.zeros(len(start), np.int64)}
        levels.append(node)
        if not split.any():
            break
        inside = split[member]
        member, place = member[inside], place[inside]
        own, kid = order[place], np.zeros(len(member), np.int64)
        nearest = np.full(len(member), np.iinfo(np.int64).max)
        left = np.arange(len(member))
        for number in range(_CHILDREN):
            heads = _firsts(member[left])
            centre = np.repeat(own[left[heads]], np.diff(np.append(heads, len(left))))
            away = ((points[own[left]] - points[centre]) ** 2).sum(1)
            closer = away < nearest[left]
            nearest[left[closer]], kid[left[closer]] = away[closer], number
            left = left[4 * away > radius2[member[left]]]
            left = left[4 * nearest[left] > radius2[member[left]]]
            if not len(left):
                break
        by_kid = np.lexsort((nearest, kid, member))
        order[place] = own[by_kid]
        heads = _firsts(member[by_kid] * _CHILDREN + kid[by_kid])
        first_node += len(start)
        parents = member[by_kid][heads]
        node["child"][split] = first_node + np.searchsorted(parents, np.flatnonzero(split))
        node["child_end"][split] = first_node + np.searchsorted(parents, np.flatnonzero(split), "right")
        start, end = place[heads], np.append(place[heads[1:] - 1], place[-1]) + 1
    nodes = {name: np.concatenate([level[name] for level in levels]) for name in levels[0]}
    part = nodes["start"] // count
    return Forest(
        points=points[order].reshape(parts, count, width), order=(order % count).reshape(parts, count), part=part,
        start=nodes["start"] - part * count, end=nodes["end"] - part * count, radius=nodes["radius"], child=nodes["child"], child_end=nodes["child_end"],
    )


def _distances(points: np.ndarray, books: np.ndarray) -> np.ndarray:
    """Squared distances of each point (a row) to the entries of its own codebook."""
    total = np.zeros(books.shape[:2], np.int64)
    for i in range(points.shape[1]):
        total += (points[:, i, None] - books[:, :, i]) ** 2
    return total


def assign(forest: Forest, books: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Which entry of ``books`` (part, entry, component) is nearest: part, first and last place, and entry of runs of
    points that cover every place once. Ties go to the lower entry."""
    front = np.flatnonzero(forest.start == 0)[: len(books)]
    while len(front):
        deeper = []
        for at in range(0, len(front), _BLOCK):
            node = front[at : at + _BLOCK]
            part, start = forest.part[node], forest.start[node]
            away = _distances(forest.points[part, start].astype(np.int64), books[part])
            best = away.argmin(1)
            least = np.sqrt(away[np.arange(len(node)), best].astype(np.float64))
            away[np.arange(len(node)), best] = np.iinfo(np.int64).max
            gap = np.sqrt(away.min(1).astype(np.float64)) - least
            sure = (gap > 2 * forest.radius[node] * (1 + 1e-9) + 1e-6 * (1 + least)) | (forest.radius[node] == 0)
            yield part[sure], start[sure], forest.end[node][sure], best[sure]
            node = node[~sure]
            leaf = node[forest.child[node] == 0]
            size = forest.end[leaf] - forest.start[leaf]
            place = np.repeat(forest.start[leaf] - np.cumsum(size) + size, size) + np.arange(size.sum())
            part = np.repeat(forest.part[leaf], size)
            for i in range(0, len(place), _BLOCK):
                some, of = place[i : i + _BLOCK], part[i : i + _BLOCK]
                yield of, some, some + 1, _distances(forest.points[of, some].astype(np.int64), books[of]).argmin(1)
            inner = node[forest.child[node] > 0]
            size = forest.child_end[inner] - forest.child[inner]
            deeper.append(np.repeat(forest.child[inner] - np.cumsum(size) + size, size) + np.arange(size.sum()))
        front = np.concatenate(deeper)


def entry_sums(forest: Forest, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per part and entry, how many points it is nearest to and their sum."""
    sums = np.concatenate([np.zeros_like(forest.points[:, :1], np.int64), np.cumsum(forest.points, 1, dtype=np.int64)], 1)
    counts, totals = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
    for part, start, end, entry in assign(forest, books):
        np.add.at(counts, (part, entry), end - start)
        np.add.at(totals, (part, entry), sums[part, end] - sums[part, start])
    return counts, totals


def encode(forest: Forest, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per vector its code (an entry for each part) and squared error."""
    parts, count = forest.order.shape
    entries = np.zeros((parts, count), np.int64)
    for part, start, end, entry in assign(forest, books):
        size = end.astype(np.int64) - start
        places = np.repeat(part * count + start - np.cumsum(size) + size, size) + np.arange(size.sum())
        entries.ravel()[places] = np.repeat(entry, size)
    codes, errors = np.zeros((count, parts), np.uint8), np.zeros(count, np.int64)
    for part in range(parts):
        apart = forest.points[part].astype(np.int64) - books[part][entries[part]]
        codes[forest.order[part], part] = entries[part]
        errors[forest.order[part]] += (apart**2).sum(1)
    return codes, errors


def _integers(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """Vectors as rows of floor(scale * component), held within ``LARGEST``."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    return np.clip(np.floor(values * scale), -LARGEST, LARGEST).astype(np.int64)


def usable_vectors(df: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """The rows whose vector has the most common length and only finite components, and that length."""
    real = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = df.filter(F.col(vector).isNotNull() & (F.size(vector) > 0)).filter(real)
    common = whole.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = common.width if common else 0
    return whole.filter(F.size(vector) == width), width


def _forests(kept: DataFrame, carried: list[str], vector: str, width: int, parts: int, scale: int) -> DataFrame:
    """A row for every ``TREE_VECTORS`` vectors of a task: their cover trees and the carried columns as lists."""

    def run(batches):
        held: list[pa.RecordBatch] = []

        def row(held):
            rows = pa.Table.from_batches(held).combine_chunks()
            forest = build_forest(_integers(rows[vector].combine_chunks(), width, scale), parts).to_row()
            lists = [pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), rows[c].combine_chunks()) for c in carried]
            return pa.RecordBatch.from_arrays([*lists, *(pa.array([v], pa.binary()) for v in forest.values())], [*carried, *forest])

        for batch in batches:
            while batch.num_rows:
                room = TREE_VECTORS - sum(b.num_rows for b in held)
                held.append(batch.slice(0, room))
                batch = batch.slice(room)
                if sum(b.num_rows for b in held) == TREE_VECTORS:
                    yield row(held)
                    held = []
        if held:
            yield row(held)

    kinds = dict(kept.dtypes)
    schema = ", ".join([*(f"`{c}` array<{kinds[c]}>" for c in carried), *(f"{name} binary" for name in Forest.FIELDS)])
    return kept.select(*carried, vector).mapInArrow(run, schema)


def _forest_rows(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, Forest]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            yield row, Forest.from_row({name: row[name][0].as_buffer() for name in Forest.FIELDS}, parts)


def _next_books(forests: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry replaced by the floor of the mean of the parts nearest to it; unused entries stay."""
    parts, entries, width = books.shape

    def run(batches):
        counts, totals = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for _, forest in _forest_rows(batches, parts):
            for total, more in zip((counts, totals), entry_sums(forest, books)):
                total += more
        part, entry = np.nonzero(counts)
        sums = pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * width, pa.array(totals[part, entry].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), sums], ["part", "entry", "points", "sums"])

    found = forests.select(*Forest.FIELDS).mapInArrow(run, "part long, entry long, points long, sums array<long>")
    totals = found.groupBy("part", "entry").agg(F.sum("points").alias("points"), *(F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(width)))
    books = books.copy()
    for part, entry, points, *sums in totals.collect():
        books[part, entry] = [s // points for s in sums]
    return books


def compress_vectors(
    df: DataFrame, vector_id: str, vector: str, keep: tuple[str, ...] = (), parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors and the codebooks (part, entry, component) that they refer to.

    The rows have ``vector_id``, the columns of ``keep``, ``code`` (two hex digits for each part, in order) and ``error``
    (squared distance to the vector that the code stands for, in units of 1 / ``scale``). Codebooks start with the
    vectors of the smallest ids (ties: the smaller vector; null ids last) and are refined in ``rounds``.

    Left out are rows whose vector is null, empty, of an uncommon length, or holds null or non-finite components. Components
    beyond 2^27 / ``scale`` count as that. With fewer vectors than ``entries``, codebooks are shorter; an empty table
    gives no rows and no entries. Raises when the vectors' length is not a multiple of ``parts``."""
    if entries > 256:
        raise ValueError("an entry's number must fit two hex digits")
    kept, width = usable_vectors(df.select(vector_id, *keep, vector), vector)
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    starts = kept.select(vector).orderBy(F.col(vector_id).asc_nulls_last(), vector).limit(entries).collect()
    first = _integers(pa.array([list(r[0]) for r in starts], pa.list_(pa.float64())), max(width, 1), scale)[:, :width]
    books = np.ascontiguousarray(first.reshape(len(starts), parts, -1).transpose(1, 0, 2)) if starts else np.zeros((parts, 0, 0), np.int64)
    carried = [vector_id, *keep]
    forests = _forests(kept, carried, vector, width, parts, scale)
    forests = stored(forests, "trees", maxRecordsPerFile=TREES_A_FILE)
    for _ in range(rounds if starts else 0):
        books = _next_books(forests, books)

    def run(batches):
        for row, forest in _forest_rows(batches, parts):
            codes, errors = encode(forest, books)
            text = pa.array([code.tobytes().hex() for code in codes], pa.string())
            yield pa.RecordBatch.from_arrays([*(row[c].flatten() for c in carried), text, pa.array(errors)], [*carried, "code", "error"])

    kinds = dict(df.dtypes)
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in carried), "code string", "error long"])
    return forests.mapInArrow(run, schema), books
