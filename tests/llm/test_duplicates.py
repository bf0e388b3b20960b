"""Exact copies, similar documents and benchmark passages against plain versions."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tests.llm.helpers import SENTENCE, odd_documents, similar_groups, words
from triplake.llm import contamination, exact_copies, min_max_hash, near_copies, set_groups
from triplake.llm.components import connected_components
from triplake.llm.text_bytes import word_hashes


def test_copies_of_odd_rows(spark):
    rows = exact_copies.copy_groups(odd_documents(spark)).collect()
    assert len(rows) == 14
    by_text = {}
    for r in rows:
        by_text.setdefault(r.text_sha256, []).append(r)
    cats = by_text[hashlib.sha256(b"The cat sat on the mat.").hexdigest()]
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in cats} == {(1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False)}
    assert {r.doc_id for r in by_text[hashlib.sha256(b"").hexdigest()]} == {3, 4}
    assert all(sum(r.kept for r in group) == 1 for group in by_text.values())


def test_frequent_text_is_decided_without_a_shuffle_of_its_rows(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'same', concat('own ', id)) AS text")
    kept = exact_copies.drop_copies(docs).collect()
    assert len(kept) == 2001 and [r.doc_id for r in kept if r.text == "same"] == [2997]


def test_repeated_winners_leave_one_row(spark):
    docs = spark.range(3000).selectExpr("IF(id % 3 = 0, 9000, id) AS doc_id", "IF(id % 3 = 0, 'same', concat('own ', id % 1500)) AS text")
    kept = exact_copies.drop_copies(docs).collect()
    texts = [r.text for r in kept]
    assert len(set(texts)) == len(texts) == 1001 and all(r.doc_id >= 1500 for r in kept)


def test_dropping_keeps_columns(spark):
    docs = odd_documents(spark)
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == 10
    assert near_copies.drop_similar(docs).columns == docs.columns


def test_empty_tables(spark):
    docs = odd_documents(spark).limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    assert exact_copies.copy_groups(docs).count() == 0
    assert near_copies.similar_documents(docs).count() == 0
    assert min_max_hash.near_duplicates(docs).count() == 0
    assert contamination.contamination(docs, bench).count() == 0
    assert contamination.drop_contaminated(odd_documents(spark), bench).count() == 14


def test_similar_documents_match_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for group in range(12):
        base = [rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(rng.randint(5, 120))]
        for _ in range(rng.randint(1, 12)):
            text = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                text[rng.randrange(len(text))] = "changed"
            rows.append((len(rows), " ".join(text)))
    rows += [(900, None), (901, ""), (902, "one"), (903, "One"), (904, "one two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for size, num, den in ((3, 90, 100), (5, 8, 10)):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.similar_documents(docs, size=size, threshold=(num, den)).collect()}
        assert found == similar_groups(rows, size, num, den)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in min_max_hash.near_duplicates(docs).collect()}
    assert found == similar_groups(rows, 5, 85, 100)


def test_near_duplicates_of_odd_rows(spark):
    found = min_max_hash.near_duplicates(odd_documents(spark)).collect()
    assert len(found) == 14
    assert {(r.doc_id, r.component_id, r.kept) for r in found} == {
        (1, 1, True), (2, 1, False), (3, 3, True), (4, 4, True), (5, 5, True), (6, 6, True), (7, 6, False), (8, 6, False),
        (9, 9, True), (None, None, True), (10, 10, True), (11, 11, True), (12, 12, True),
    }
    assert {r.doc_id: r.n_shingles for r in found}[5] == 0


@pytest.mark.parametrize("sets", [4, 16])
def test_large_groups_are_compared_in_parts(spark, monkeypatch, sets):
    """Copies that drift away from their first version, so that most are linked only through others."""
    rng = random.Random(sets)
    text, rows = [f"w{i}" for i in range(150)], []
    for i in range(70):
        rows.append((i, " ".join(text)))
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(150)] = f"new{i}"
    rng.shuffle(rows)
    monkeypatch.setattr(set_groups, "PART_SETS", sets)
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string")
    rows = [tuple(r) for r in docs.collect()]
    for found, size, num in ((near_copies.similar_documents(docs, size=3, threshold=(90, 100)), 3, 90), (min_max_hash.near_duplicates(docs), 5, 85)):
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == similar_groups(rows, size, num, 100)


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(4)
    off = []
    for both in range(50, 400, 10):
        s = rng.integers(0, 1 << 63, 400, dtype=np.uint64)
        half = (400 - both) // 2
        a, b = min_max_hash.min_max_values([s[: both + half], np.concatenate([s[:both], s[both + half :]])], 256)
        off.append((a == b).mean() - both / 400)
    assert abs(np.mean(off)) < 0.01 and np.max(np.abs(off)) < 0.1


def test_constructed_words_have_different_hashes():
    """Two long words of a and b (made up for this test) that equal each other under any polynomial modulo 2^64."""
    word = "a"
    for _ in range(10):
        word += word.translate(str.maketrans("ab", "ba"))
    for a, b in ((word, word.translate(str.maketrans("ab", "ba"))), (word * 2, word * 2 + "a"), ("a\0", "a")):
        data = np.frombuffer(f"{a} {b}".encode(), np.uint8)
        assert len(set(word_hashes(data, np.array([0, len(data)]))[0].tolist())) == 2


def test_low_thresholds_are_refused(spark):
    for search in (near_copies.similar_documents, min_max_hash.near_duplicates):
        with pytest.raises(ValueError, match="one half"):
            search(odd_documents(spark), threshold=(3, 10))


def test_leads_split_over_parts_lose_no_link(spark, monkeypatch):
    rng = random.Random(6)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(60):
        text = list(base)
        for _ in range(rng.randint(0, 2)):
            text[rng.randrange(60)] = f"new{rng.randrange(9)}"
        rows.append((i, " ".join(text)))
    monkeypatch.setattr(set_groups, "PART_SHINGLES", 500)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.similar_documents(docs, size=3, threshold=(90, 100)).collect()}
    assert found == similar_groups(rows, 3, 90, 100)


def test_sets_alone_in_their_part_are_compared_with_the_lead(spark, monkeypatch):
    rows = []
    for group in range(12):
        text = [f"g{group}w{i}" for i in range(60)]
        for copy in range(2 + group % 2):
            rows.append((len(rows), " ".join([*text, f"end{copy}"])))
    monkeypatch.setattr(set_groups, "PART_SHINGLES", 100)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.similar_documents(docs, size=3, threshold=(90, 100)).collect()}
    assert found == similar_groups(rows, 3, 90, 100)


def test_overlaps_are_derived_exactly():
    rng = np.random.default_rng(3)
    base = np.arange(100, dtype=np.uint64)
    sets = [np.sort(np.concatenate([rng.choice(base, 100 - k, replace=False), 1000 + 20 * i + np.arange(k, dtype=np.uint64)])) for i, k in enumerate(rng.integers(0, 12, 30))]
    root = list(range(30))
    for a, b in set_groups.link_sets(sets, 0, 9, 10):
        both = len(np.intersect1d(sets[a], sets[b]))
        assert both * 10 >= 9 * (len(sets[a]) + len(sets[b]) - both)
        root = [root[a] if r == root[b] else r for r in root]
    for a in range(30):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if both * 10 >= 9 * (len(sets[a]) + len(sets[b]) - both):
                assert root[a] == root[b]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}


def test_contamination_matches_a_plain_scan(spark):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    bench = [(1, SENTENCE), (2, "Short ITEM É"), (3, None), (4, "..."), (20, "short item É"), (5, " ".join("abc"[i % 3] for i in range(30)))]
    docs = [(1, "so " + SENTENCE[:110] + " end"), (2, "a short, item É!"), (3, "short item é"), (4, None), (5, "a b c " * 50), (6, "b " * 9), (7, SENTENCE + " x" * 2000)]
    windows = {}
    for item, text in bench:
        w = words(text, pattern)
        for i in range(max(1, len(w) - 12)) if w else ():
            windows.setdefault(tuple(w[i : i + 13]), set()).add(str(item))
    expected = {}
    for key, text in docs:
        w, hit, items = words(text, pattern), set(), set()
        for window, names in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    items |= names
        expected[key] = (len(w), len(hit), sorted(items), bool(hit) and 20 * len(hit) >= len(w))
    found = contamination.contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(bench, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found.collect()} == expected
    assert contamination.contamination(odd_documents(spark), spark.createDataFrame(bench, "item_id long, text string")).count() == 14


def test_terms_near_each_other_in_any_order(spark):
    docs = spark.createDataFrame([(1, "red x blue"), (2, "blue red"), (3, "red a b c d e f g blue")], "doc_id long, text string")
    windows = contamination.rarest_terms(docs, contamination.benchmark_windows(spark.createDataFrame([(1, "red blue")], "item_id long, text string")))
    found = contamination.proximity_matches(contamination.index_terms(docs, windows), windows, slop=3)
    assert {r.doc for r in found.collect()} == {1, 2}


def test_terms_of_long_windows_near_each_other(spark):
    item = [f"term{i}" for i in range(14)]
    window, gap = item[:13], ["x"] * 5
    docs = [
        (1, window), (2, window[::-1]), (3, window[:6] + gap + window[6:]), (4, window[:6] + gap + ["x"] + window[6:]), (5, window[:12] + gap),
        (None, ["x"] * 40 + window[:1] + gap + window[:0:-1]), (7, window[7:] + ["x"] * 12 + window[:7]), (8, ["Term13", *gap, *item[1:13]]),
    ]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in docs], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item)), (2, "other words")], "item_id long, text string")
    found = {r.doc_id: (r["items"], r.near_items) for r in contamination.contamination(docs, bench, slop=5).collect()}
    assert found == {1: (["1"], ["1"]), **dict.fromkeys((2, 3, None, 8), ([], ["1"])), **dict.fromkeys((4, 5, 7), ([], []))}
