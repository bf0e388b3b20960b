"""Vector compression against a plain version of Lloyd's rounds."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from triplake.llm import vector_codes


def plain_codes(rows, parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = sorted((i, [min(max(math.floor(256 * x), -(1 << 27)), 1 << 27) for x in v]) for i, v in rows)
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            near = [(nearest(v[p], book)[1], v[p]) for v in cut.values()]
            for e in range(len(book)):
                mine = [v for k, v in near if k == e]
                if mine:
                    book[e] = [sum(c) // len(mine) for c in zip(*mine)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ("".join(f"{e:02x}" for _, e in best), sum(d for d, _ in best)) for i, best in found.items()}, books


def test_codes_match_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "TREE_VECTORS", 150)
    rng = random.Random(8)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(9)]
    rows = [(i, [rng.gauss(c, 0.05) for c in rng.choice(centres)]) for i in range(900)]
    rows += [(2000 + i, centres[0]) for i in range(300)]  # a third of all rows are equal
    rows += [(5, centres[1]), (3000, [1e30, -1e30] + [0.0] * 6), (3001, [-0.0] * 8)]
    odd = [(9000, None), (9001, []), (9002, [1.0, None] + [0.0] * 6), (9003, [float("nan")] * 8), (9004, [float("inf")] * 8), (9005, [1.0] * 4)]
    df = spark.createDataFrame([(i, v, "x", 1, 2) for i, v in rows + odd], "vec_id long, embedding array<double>, code string, points int, start int").repartition(5)
    found, books = vector_codes.compress_vectors(df, "vec_id", "embedding", parts=4, entries=20)
    assert found.columns == ["vec_id", "code", "error"]
    found = sorted(map(tuple, found.collect()))
    assert [f[0] for f in found] == sorted(i for i, _ in rows)
    expected, plain_books = plain_codes([((i, k), v) for k, (i, v) in enumerate(sorted(rows))], 4, 20, 2)
    assert books.tolist() == plain_books
    assert sorted((i, *c) for (i, _), c in expected.items()) == found


def test_subtrees_are_given_to_one_entry_at_once():
    rng = np.random.default_rng(2)
    vectors = np.concatenate([rng.integers(-5, 6, (500, 6)) + centre for centre in rng.integers(-9000, 9000, (8, 6))])
    forest = vector_codes.build_forest(vectors, 2)
    books = np.ascontiguousarray(vectors[::500].reshape(8, 2, 3).transpose(1, 0, 2))
    runs = sum(len(part) for part, *_ in vector_codes.assign(forest, books))
    assert runs < 100
    counts, totals = vector_codes.entry_sums(forest, books)
    assert counts.sum() == 8000 and (totals.sum(1).ravel() == vectors.sum(0)).all()


def test_few_or_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    codes, books = vector_codes.compress_vectors(empty, "vec_id", "embedding", keep=("label",))
    assert codes.columns == ["vec_id", "label", "code", "error"] and codes.count() == 0 and books.size == 0
    few = spark.createDataFrame([(None, [0.5] * 16, 1), (2, [0.25] * 16, None)], empty.schema)
    codes, books = vector_codes.compress_vectors(few, "vec_id", "embedding", keep=("label",))
    assert {tuple(r) for r in codes.collect()} == {(2, None, "00" * 16, 0), (None, 1, "01" * 16, 0)}
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress_vectors(few, "vec_id", "embedding", parts=5)
