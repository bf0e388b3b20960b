"""The trie of conversations against a plain one built from tuples."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from triplake.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, node string, depth int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for node, convs in members.items():
        below = [m for m in members if m[: len(node)] == node]
        leaves = sum(not any(m[:-1] == leaf and m for m in members) for leaf in below)
        saved = sum((len(members[m]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", m[-1][1])) for m in below if m)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(m) == len(node) + 1 for m in below)
        rows.add((min(convs), len(node), parent, len(convs), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize(("piece_bits", "block_bits", "batch"), [(12, 10, 1 << 16), (2, 1, 8)])
def test_trie_matches_a_plain_one(spark, monkeypatch, piece_bits, block_bits, batch):
    monkeypatch.setattr(prefix_trie, "PIECE_BITS", piece_bits)
    monkeypatch.setattr(prefix_trie, "TURNS_A_BLOCK_BITS", block_bits)
    monkeypatch.setattr(prefix_trie, "IDS_A_BLOCK_BITS", block_bits)
    monkeypatch.setattr(prefix_trie, "BATCH_NODES", batch)
    rng = random.Random(3)
    # Turns made up for this test; few different ones, so that openings are shared.
    conversations = {i: [(rng.choice("ab"), rng.choice(["one two", "x", ""])) for _ in range(rng.randint(0, 5))] for i in range(-3, 50)}
    conversations |= {i: [("a", "same words here")] * 3 for i in range(60, 90)}
    conversations[99] = [("a", "x")] * 40
    rows = [(i, 7 * k + i % 3 if k else None, r or None, t or None, "n", 1) for i, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "a", "x", "n", 1)], SCHEMA)
    ids = spark.createDataFrame([(i,) for i in conversations] + [(None,)], "conv_id long")
    found = prefix_trie.conversation_trie(turns, ids)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_trie(conversations), key=str)


def test_no_conversations_and_repeated_rows(spark):
    assert prefix_trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
    twice = spark.createDataFrame([(1, 0, "a", "x", "", 1)] * 2, SCHEMA)
    assert {(r.depth, r.n_convs, r.n_leaves) for r in prefix_trie.conversation_trie(twice).collect()} == {(0, 1, 1), (1, 1, 1), (2, 1, 1)}


def test_subtree_totals_of_random_forests():
    rng = np.random.default_rng(1)
    for shape in range(40):
        n = int(rng.integers(1, 300))
        parent = np.array([i if i == 0 or rng.random() < 0.02 else (i - 1 if shape % 3 == 0 else int(rng.integers(0, i))) for i in range(n)])
        values = rng.integers(0, 100, (n, 2))
        totals, weight = values.copy(), rng.integers(1, 9, n)
        for i in range(n - 1, 0, -1):
            if parent[i] != i:
                totals[parent[i]] += totals[i]
                weight[parent[i]] += weight[i]
        assert (prefix_trie.subtree_totals(parent, weight, values) == totals).all()
