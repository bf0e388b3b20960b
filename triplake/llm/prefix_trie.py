"""The trie of openings that conversations share, with totals for every subtree.

A node stands for a sequence of first turns; its members are the conversations that begin so. Turns are
hashed with their place, and the running xor of a conversation's hashes names the nodes that it passes.

Totals over subtrees come from a centroid decomposition of the parent edges: a component is split at
the node that leaves no part heavier than half of it, the total below that node is added to all nodes on
the path from it to the component's top, and the parts are split in turn. So even a chain of any length
takes only a logarithmic number of rounds. A node's weight, the turns of all members from it onwards, is
known from grouping alone.

To spread the work, nodes are first cut into pieces by the magnitude of their weight. A piece is a
connected set of nodes of one magnitude, so it has a bounded number of nodes at any depth. Pieces
of all light nodes are rolled up at once, in parallel; their totals then count as values of the heavier
nodes they hang from.
"""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.llm.stored import stored

TURNS_A_BLOCK_BITS = 10
IDS_A_BLOCK_BITS = 12
PIECE_BITS = 12
BATCH_NODES = 1 << 16
NODE = ("depth", "node")


def _running(rows: DataFrame, order: list[Column], **totals: tuple) -> DataFrame:
    """Running totals within each conversation: for each name an aggregate function, its column and how to add
    the totals of earlier blocks. Very long conversations are spread over tasks by blocks of turns."""
    inside = Window.partitionBy("conv", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv", "block").agg(*(agg(column).alias(name) for name, (agg, column, _) in totals.items()))
    before = blocks.select("conv", "block", *(F.coalesce(agg(name).over(earlier), F.lit(0)).alias(f"before_{name}") for name, (agg, _, _) in totals.items()))
    rows = rows.withColumns({name: agg(column).over(inside) for name, (agg, column, _) in totals.items()}).join(before, ["conv", "block"])
    return rows.withColumns({name: add(F.col(name), F.col(f"before_{name}")) for name, (_, _, add) in totals.items()}).drop(*(f"before_{name}" for name in totals))


def _visits(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """``conv``, ``depth``, the node's name (``p``, ``q``), ``words`` of its last turn and the conversation's ``length``, for
    every node that a conversation passes, the root included."""
    content = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"), 256)
    turns = turns.select(
        "conv", "turn", F.coalesce(F.shiftright("turn", TURNS_A_BLOCK_BITS), F.lit(-(1 << 62))).alias("block"),
        *(F.conv(F.substring(content, i, 15), 16, 10).cast("long").alias(name) for i, name in ((1, "a"), (16, "b"))),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")]
    placed = _running(turns, order, depth=(F.sum, F.lit(1).cast("long"), lambda a, b: a + b))
    # A random number that no text can be made to fit keeps different openings apart.
    secret = F.lit(secrets.randbits(62))
    hashed = placed.withColumns({"x": F.xxhash64(secret, "depth", "a", "b"), "y": F.xxhash64("b", "a", "depth", secret)})
    both = {name: (F.bit_xor, F.col(c), lambda a, b: a.bitwiseXOR(b)) for name, c in (("p", "x"), ("q", "y"))}
    passed = _running(hashed, [F.col("depth")], **both)
    lengths = turns.select("conv", F.lit(1).cast("long").alias("length")).unionByName(ids.select("conv", F.lit(0).cast("long").alias("length"))).groupBy("conv").agg(F.sum("length").alias("length"))
    zero = F.lit(0).cast("long")
    roots = lengths.select("conv", zero.alias("depth"), zero.alias("p"), zero.alias("q"), zero.alias("words"), "length")
    return roots.unionByName(passed.join(lengths, "conv").select("conv", "depth", "p", "q", "words", "length"))


def subtree_totals(parent: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each node of a forest the sum of ``values`` (a row each) over its subtree, by centroid decomposition.

    ``parent`` is a node's parent, or the node itself at the top; parents stand before their children. ``weight`` is the
    weight of a node's subtree and larger than that of its children together."""
    up, weight, found = parent.copy(), weight.copy(), np.zeros_like(values)
    top = _tops(up)
    left = np.arange(len(up))
    while len(left):
        heavy = left[2 * weight[left] >= weight[top[left]]]
        centroid = np.full(len(up), -1)
        centroid[top[heavy]] = heavy  # the last, so the deepest, of each component
        cut = centroid[centroid >= 0]
        above = up[cut]
        is_cut = np.zeros(len(up), bool)
        is_cut[cut] = True
        orphans = left[is_cut[up[left]] & (up[left] != left)]
        below = up[orphans]
        path = up.copy()
        up[orphans], up[cut] = orphans, cut
        top = _tops(up)
        left = left[~is_cut[left]]
        parts = np.zeros_like(values)
        np.add.at(parts, top[left], values[left])
        totals = values.copy()
        np.add.at(totals, below, parts[orphans])
        total, lost = totals[cut], weight[cut]
        found[cut] += total
        inside = above != cut
        at, total, lost = above[inside], total[inside], lost[inside]
        while len(at):
            found[at] += total
            weight[at] -= lost
            inside = path[at] != at
            at, total, lost = path[at][inside], total[inside], lost[inside]
    return found


def _tops(up: np.ndarray) -> np.ndarray:
    """The top that each node reaches, by doubling the steps."""
    while not np.array_equal(up, further := up[up]):
        up = further
    return up


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole pieces, about ``BATCH_NODES`` nodes at a time, from batches sorted by piece."""
    held = None
    for batch in batches:
        held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        if held.num_rows >= BATCH_NODES:
            depth, node = held["top_depth"].to_numpy(), held["top_node"].to_numpy()
            other = np.flatnonzero((depth != depth[-1]) | (node != node[-1]))
            if len(other):
                yield held.slice(0, other[-1] + 1)
                held = held.slice(other[-1] + 1)
    if held is not None and held.num_rows:
        yield held


def _roll_up(rows: DataFrame) -> DataFrame:
    """The rows (whole pieces) with ``n_children`` complete, and ``n_leaves`` and ``saved_tokens`` summed over each node's subtree."""

    def run(batches):
        for rows in _pieces(batches):
            rows = rows.take(np.lexsort((rows["node"].to_numpy(), rows["depth"].to_numpy())))
            depth, node = rows["depth"].to_numpy(), rows["node"].to_numpy()
            ids, code = np.unique(node, return_inverse=True)
            places = depth * len(ids) + code
            inner = np.flatnonzero((depth != rows["top_depth"].to_numpy()) | (node != rows["top_node"].to_numpy()))
            parents = rows["parent"].take(pa.array(inner)).to_numpy()
            parent = np.arange(len(node))
            parent[inner] = np.searchsorted(places, (depth[inner] - 1) * len(ids) + np.searchsorted(ids, parents))
            children = rows["n_children"].to_numpy() + np.bincount(parent[inner], minlength=len(node))
            values = np.stack([rows["n_leaves"].to_numpy() + (children == 0), rows["saved_tokens"].to_numpy()], 1)
            leaves, saved = subtree_totals(parent, rows["weight"].to_numpy(), values).T
            new = {"n_children": children, "n_leaves": leaves, "saved_tokens": saved}
            yield from pa.table({name: pa.array(np.ascontiguousarray(new[name])) if name in new else rows[name] for name in rows.column_names}).to_batches()

    placed = rows.repartition("top_depth", "top_node").sortWithinPartitions("top_depth", "top_node")
    return placed.mapInArrow(run, rows.schema)


def _ends(visits: DataFrame) -> DataFrame:
    """Per node at which conversations end, ``ends_sha256``: SHA-256 of their ids, ascending and joined with commas.
    Ids are joined in blocks first, so that the task which digests a node's list reads few rows."""
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv")), lambda c: c.cast("string")), ",")
    blocks = visits.filter("depth = length").groupBy(*NODE, F.shiftright("conv", IDS_A_BLOCK_BITS).alias("block")).agg(ids.alias("ids"))

    def run(batches):
        last, digest = None, None
        for batch in batches:
            done = []
            for depth, node, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids"))):
                if (depth, node) == last:
                    digest.update(b"," + ids.encode())
                    continue
                if last:
                    done.append((*last, digest.hexdigest()))
                last, digest = (depth, node), hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip((*NODE, "ends_sha256"), row)) for row in done])
        if last:
            yield pa.RecordBatch.from_pylist([dict(zip((*NODE, "ends_sha256"), (*last, digest.hexdigest())))])

    return blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").mapInArrow(run, "depth long, node long, ends_sha256 string")


def _tree(visits: DataFrame) -> DataFrame:
    """A row for each node with its parent and the piece that it belongs to."""
    first = visits.groupBy("conv", "band").agg(F.min(F.struct("depth", "node")).alias("top"))
    parents = visits.select("conv", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("band").alias("parent_band"))
    own = visits.filter("conv = node").join(parents, ["conv", "depth"], "left").join(first, ["conv", "band"])
    none = F.lit(0).cast("long")
    return own.select(
        *NODE, "parent", "band", "parent_band", F.col("top.depth").alias("top_depth"), F.col("top.node").alias("top_node"), "weight", "n_convs",
        none.alias("n_children"), none.alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """A row for every distinct opening (node) of the conversations, the empty one (the root) included.

    Columns, all long but the last: ``conv_id``, the smallest member; ``depth``, its number of turns; ``parent_conv_id``
    (null at the root); ``n_convs``, its members; ``n_children``; ``n_leaves``, the childless nodes of its subtree;
    ``saved_tokens``, the words not repeated if each node of the subtree were stored once: (members - 1) times the words
    of the node's last turn; ``ends_sha256``, a digest of the ids of the conversations that end there.

    ``conversations`` names further conversations, those without turns. Turns are ordered by ``turn``, null first, ties by
    content. Null roles and texts count as empty, rows without a conversation are left out, and no conversations give no
    rows. Ids are integers."""
    own = turns.filter(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv"), F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")
    )
    ids = turns if conversations is None else conversations
    ids = ids.select(F.col(conv_id).cast("long").alias("conv")).filter("conv is not null").distinct()
    visits = stored(_visits(own, ids), "visits")
    nodes = visits.groupBy("depth", "p", "q").agg(
        F.min("conv").alias("node"), F.count(F.lit(1)).alias("n_convs"), F.sum(F.col("length") - F.col("depth") + 1).alias("weight"), F.max("words").alias("words")
    )
    nodes = stored(nodes.withColumn("band", ((F.length(F.bin("weight")) - 1) / PIECE_BITS).cast("int")), "nodes")
    visits = stored(visits.drop("words").join(nodes, ["depth", "p", "q"]).drop("p", "q"), "visits")
    tree = stored(_tree(visits), "trie")
    done: DataFrame | None = None
    for band in sorted(row.band for row in tree.select("band").distinct().collect()):
        rows = tree.filter(F.col("band") == band)
        if done is not None:
            hanging = done.filter((F.col("parent_band") == band) & (F.col("depth") == F.col("top_depth")) & (F.col("node") == F.col("top_node")))
            hanging = hanging.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(
                F.count(F.lit(1)).alias("more_children"), F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_tokens")
            )
            added = {"n_children": "more_children", "n_leaves": "more_leaves", "saved_tokens": "more_tokens"}
            rows = rows.join(hanging, [*NODE], "left").withColumns({name: F.col(name) + F.coalesce(more, F.lit(0)) for name, more in added.items()}).select(tree.columns)
        totals = stored(_roll_up(rows), "totals")
        done = totals if done is None else done.unionByName(totals)
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return (tree if done is None else done).join(_ends(visits), [*NODE], "left").select(
        F.col("node").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256")
    )
