"""Exact comparison of the word-shingle sets that candidate groups bring together.

A group is a lead and the sets found under it. Its similar pairs are looked for where the
group's rows meet, and only links that connect sets are returned, never all pairs:

1. A parity bitmap of each set bounds the difference of two sets from below. Sets that can't be
   similar to any other of their group are dropped before any set is fetched.
2. The other sets are compared first with the lead. The overlaps of a set that resembles the
   lead are then derived from the lead's own answers and the few shingles in which the two
   differ. Sets that are already connected are not compared again.

Large groups are cut into parts of bounded size, each with a copy of the lead. The sets that
their part does not connect to the lead are then cut into blocks, and every block meets every
part in a task of its own. So no task holds more than a block and a part, and the rows copied
grow with the sets that are unlike their lead, not with the square of the group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.components import connected_components
from triplake.llm.stored import broadcast_if_small, stored
from triplake.llm.text_bytes import mix, shingle_sets, slices

MAP_BITS = 1024
PART_SETS = 256
PART_SHINGLES = 4_000_000


def text_sets(batch: pa.RecordBatch, column: int, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text of a column."""
    for _, data, offsets in slices(batch.column(column)):
        yield from shingle_sets(data, offsets, size)


def needed_overlap(a, b, num: int, den: int):
    """The least intersection at which sets of these sizes have a Jaccard of num / den."""
    return -(-num * (a + b) // (num + den))


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """For each hash bucket whether it holds an odd number of the set's shingles."""
    width = max(MAP_BITS, 1 << (len(shingles) - 1).bit_length())
    bits = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(bits.astype(np.uint8)).tobytes()


def fingerprint(shingles: np.ndarray) -> bytes:
    """128 bits that equal sets share."""
    return np.array([np.bitwise_xor.reduce(mix(shingles)), np.add.reduce(mix(shingles + np.uint64(len(shingles))))]).tobytes()


def _runs(batches, keys: int) -> Iterator[pa.Table]:
    """Rows that agree in the first ``keys`` columns, from batches sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = list(zip(*(batch.column(i).to_pylist() for i in range(keys))))
        start = 0
        for i, value in enumerate(values):
            if value != last:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, last = [], i, value
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def _may_link(n: np.ndarray, bitmaps: list[bytes], probes: np.ndarray, num: int, den: int) -> np.ndarray:
    """Which sets may be similar to another one, where one of the two is a probe. Bits that differ in two parity
    bitmaps are at most the elements that differ; a bitmap is folded once to compare it with those of half its width."""
    widths = np.array([len(b) for b in bitmaps])
    keep = np.zeros(len(n), bool)
    for width in np.unique(widths):
        own, wider = np.flatnonzero(widths == width), np.flatnonzero(widths == 2 * width)
        rows = np.concatenate([own, wider])
        maps = np.frombuffer(b"".join(bitmaps[i] for i in own), np.uint64).reshape(len(own), -1)
        if len(wider):
            halves = np.frombuffer(b"".join(bitmaps[i] for i in wider), np.uint64).reshape(len(wider), 2, -1)
            maps = np.concatenate([maps, halves[:, 0] ^ halves[:, 1]])
        for i in range(min(len(own), len(rows) - 1)):
            others = i + 1 + np.flatnonzero(probes[rows[i + 1 :]] | probes[rows[i]])
            if keep[rows[i]] and keep[rows[others]].all():
                continue
            a, b = n[rows[i]], n[rows[others]]
            fits = others[np.minimum(a, b) * den >= np.maximum(a, b) * num]
            apart = np.bitwise_count(maps[fits] ^ maps[i]).sum(1, dtype=np.int64)
            b = n[rows[fits]]
            near = fits[a + b - 2 * needed_overlap(a, b, num, den) >= apart]
            if len(near):
                keep[rows[i]] = keep[rows[near]] = True
    return keep


def link_sets(sets: list[np.ndarray], lead: int, num: int, den: int, probes: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all sets which chains of similar pairs connect.

    ``lead`` is the place of the set that the others are first compared with. With ``probes``
    (a flag for each set), sets without the flag are compared with the lead and the probes only."""
    n = np.array([len(s) for s in sets])
    ends = np.cumsum(n)
    shingles, place = np.unique(np.concatenate(sets), return_inverse=True)
    own = [place[e - k : e] for e, k in zip(ends, n)]
    mark = np.zeros(len(shingles), np.int32)
    mark[own[lead]] = 1
    with_lead = np.add.reduceat(mark[place], ends - n)
    group = np.arange(len(sets))
    links = []

    def join(i: int, others: np.ndarray) -> None:
        for j in others:
            if group[i] != group[j]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]

    similar = with_lead >= needed_overlap(n[lead], n, num, den)
    similar[lead] = False
    join(lead, np.flatnonzero(similar))
    rest = np.flatnonzero(group != group[lead])
    if probes is not None:
        rest = rest[probes[rest]]
    if not len(rest) or len(sets) == 2:
        return links
    # What each set has besides the lead's shingles (+1) and lacks of them (-1); a set unlike the lead keeps its own.
    derived = 2 * with_lead > n[lead]
    changes, signs = [], []
    for i, s in enumerate(own):
        if derived[i]:
            more, less = s[mark[s] == 0], np.setdiff1d(own[lead], s, assume_unique=True)
            changes.append(np.concatenate([more, less]))
            signs.append(np.repeat(np.array([1, -1], np.int32), [len(more), len(less)]))
        else:
            changes.append(s)
            signs.append(np.ones(len(s), np.int32))
    owner = np.repeat(np.arange(len(sets)), [len(c) for c in changes])
    changes, signs = np.concatenate(changes), np.concatenate(signs)
    mark[:] = 0
    for i in rest:
        if (group == group[i]).all():
            break
        mark[own[i]] = 1
        overlap = np.bincount(owner, signs * mark[changes], len(sets)) + derived * with_lead[i]
        mark[own[i]] = 0
        near = overlap >= needed_overlap(n[i], n, num, den)
        near[i] = False
        join(i, np.flatnonzero(near))
    return links


def _together(rows: DataFrame) -> DataFrame:
    return rows.repartition("lead", "part", "block").sortWithinPartitions("lead", "part", "block")


def _likely(rows: DataFrame, light: DataFrame, num: int, den: int) -> DataFrame:
    """Of ``lead``, ``part``, ``block``, ``id``, ``probe``, the rows whose set may be similar to one that it meets."""

    def run(batches):
        for group in _runs(batches, 3):
            if group.num_rows > 1:
                group = group.combine_chunks()
                near = _may_link(group["n"].to_numpy(), group["bitmap"].to_pylist(), group["probe"].to_numpy(), num, den)
                yield from group.filter(pa.array(near)).select(["lead", "part", "block", "id", "probe"]).to_batches()

    kind = dict(rows.dtypes)["id"]
    met = _together(rows.join(light, "id").select("lead", "part", "block", "id", "probe", "n", "bitmap"))
    return met.mapInArrow(run, f"lead {kind}, part int, block int, id {kind}, probe boolean")


def _link(rows: DataFrame, fetched: DataFrame, num: int, den: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect the similar sets which meet in ``rows``; those connected to the lead all have it as ``a``."""

    def run(batches):
        for group in _runs(batches, 3):
            ids, lead, probes = group["id"].to_pylist(), group["lead"][0].as_py(), group["probe"].to_numpy()
            if len(ids) < 2:
                continue
            sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
            first = ids.index(lead) if lead in ids else int(np.argmax(probes))
            top = np.arange(len(ids))
            for a, b in link_sets(sets, first, num, den, probes):
                new, old = (top[b], top[a]) if top[b] == first else (top[a], top[b])
                top[top == old] = new
            edges = [(ids[t], ids[i]) for i, t in enumerate(top) if t != i]
            if edges:
                yield pa.RecordBatch.from_arrays([pa.array(side, group["id"].type) for side in zip(*edges)], ["a", "b"])

    kind = dict(rows.dtypes)["id"]
    met = _together(rows.join(fetched, "id").select("lead", "part", "block", "id", "probe", "shingles"))
    return met.mapInArrow(run, f"a {kind}, b {kind}")


def _fetch(texts: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``id`` and ``shingles`` (sorted 64-bit hashes) of the given documents."""

    def run(batches):
        for batch in batches:
            sets = [s.tobytes() for s in text_sets(batch, 1, size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])

    wanted = texts.join(broadcast_if_small(stored(ids.distinct(), "wanted")), "id", "left_semi")
    return stored(wanted.mapInArrow(run, f"id {dict(texts.dtypes)['id']}, shingles binary"), "sets")


def _numbered(count: str) -> F.Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def linked_sets(texts: DataFrame, under: DataFrame, sets: DataFrame, size: int, num: int, den: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all sets of each group which chains of similar pairs connect.

    ``under`` has the groups' members: ``lead`` and ``id``, the lead itself among them, without
    repeated rows. ``sets`` has ``id``, ``n`` (size of the set) and ``bitmap`` (``parity_bitmap``), and
    ``texts`` the texts (``id``, ``text``) from which sets of ``size`` words are fetched where needed."""
    under, light = stored(under, "groups"), sets.select("id", "n", "bitmap")
    weight = under.join(sets.select("id", "n"), "id").groupBy("lead").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("sets"))
    parts = F.ceil(F.greatest(F.col("n") / PART_SHINGLES, F.col("sets") / PART_SETS)).cast("int")
    large = stored(weight.select("lead", parts.alias("parts")).filter("parts > 1"), "large")
    split = broadcast_if_small(large)
    members = under.join(split, "lead", "left").filter("parts is null or id != lead")
    members = members.select("lead", F.coalesce(F.pmod(F.xxhash64("id"), F.col("parts")), F.lit(0)).cast("int").alias("part"), "id", "parts")
    leads = large.select("lead", _numbered("parts").alias("part"), F.col("lead").alias("id"))
    placed = members.drop("parts").unionByName(leads).select("lead", "part", F.lit(0).alias("block"), "id", F.lit(True).alias("probe"))
    likely = stored(_likely(placed, light, num, den), "likely")
    fetched = _fetch(texts, likely.select("id"), size)
    edges = _link(likely, fetched, num, den)
    if large.isEmpty():
        return edges
    edges = stored(edges, "links")
    members = stored(members.filter("parts is not null"), "members")
    apart = members.join(edges.select(F.col("a").alias("lead"), F.col("b").alias("id")), ["lead", "id"], "left_anti")
    blocks = stored(apart.groupBy("lead").agg(F.ceil(F.count(F.lit(1)) / PART_SETS).cast("int").alias("blocks")), "blocks")
    near_blocks = broadcast_if_small(blocks)
    probes = apart.join(near_blocks, "lead").select(
        "lead", _numbered("parts").alias("part"), F.pmod(F.xxhash64("id", F.lit(1)), F.col("blocks")).cast("int").alias("block"), "id", F.lit(True).alias("probe")
    )
    others = members.join(near_blocks, "lead").select("lead", "part", _numbered("blocks").alias("block"), "id", F.lit(False).alias("probe"))
    met = probes.unionByName(others).groupBy("lead", "part", "block", "id").agg(F.max("probe").alias("probe"))
    likely = stored(_likely(met, light, num, den), "likely")
    more = _fetch(texts, likely.select("id").join(fetched.select("id"), "id", "left_anti"), size)
    return edges.unionByName(_link(likely, fetched.unionByName(more), num, den))


def connected_documents(texts: DataFrame, every: DataFrame, groups: Callable[[DataFrame], DataFrame], size: int, num: int, den: int) -> DataFrame:
    """``id``, ``n`` and ``component`` (the smallest id reached over similar sets) of every row.

    ``every`` (stored) has for each row of ``texts`` its set's ``id``, ``n``, ``print``, ``bitmap`` and what ``groups``
    needs to bring together sets that may be similar (see ``linked_sets``). Equal sets are merged before, so
    ``groups`` gets each set once and no task gets all copies of a text. Rows with a null id get a null component."""
    known = every.filter("n > 0 and id is not null")
    rest = [F.first(c).alias(c) for c in every.columns if c not in ("id", "print")]
    sets = stored(known.groupBy("print").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), *rest), "distinct")
    found = connected_components(linked_sets(texts.filter("id is not null"), groups(sets), sets, size, num, den))
    merged = sets.join(found, sets["id"] == found["node"], "left").filter("copies > 1 or component is not null")
    merged = stored(merged.select("print", F.coalesce("component", "id").alias("component")), "merged")
    own = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return every.join(broadcast_if_small(merged), "print", "left").select("id", "n", own.alias("component"))
