"""Tokens, packing, quality, language, personal data, chats and web archives."""

from __future__ import annotations

import itertools
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.helpers import odd_documents
from triplake.llm import chat, language, packing, personal_data, quality, queries, token_counts, warc


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(queries.word_tokenizer())


def test_transducer_counts_as_the_library(library):
    rng = random.Random(2)
    signs = "abcdefghijklmnopqrstuvwxyzethanoirs   .,!?*#'-0123éèüßñ<|>ÀŁž́ \x1c\n日"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 300))) for _ in range(1500)]
    texts += ["", "it's we'RE 'd", "a<|endoftext|>b", "the" * 900, "!" * 1500, "ΑΣ İstanbul"]
    counts = token_counts.Transducer(queries.word_tokenizer()).count(texts)
    assert counts.tolist() == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_text_without_blanks_settles_in_few_rounds(library, monkeypatch):
    rng = random.Random(6)
    syllables = ["".join(rng.choice("abcdeinorst") for _ in range(rng.randint(2, 4))) for _ in range(60)]
    text = "".join(rng.choice(syllables) for _ in range(8000))
    transducer, steps = token_counts.Transducer(queries.word_tokenizer()), []
    step = transducer.step
    monkeypatch.setattr(transducer, "step", lambda states, codes: steps.append(len(states)) or step(states, codes))
    assert transducer.count([text]).tolist() == [len(library.encode(text, add_special_tokens=False).ids)]
    assert sum(steps) < 4 * len(text)


def test_tokens_and_pieces_of_odd_rows(spark, library):
    docs = odd_documents(spark)
    ids = Counter((r.doc_id, len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in docs.collect())
    assert Counter((r.doc_id, r.n_tokens) for r in token_counts.count_tokens(docs, queries.word_tokenizer()).collect()) == ids
    pieces = packing.pack_documents(docs, queries.word_tokenizer(), 64).collect()
    assert sum(r.length for r in pieces) == sum((n + 1) * k for (_, n), k in ids.items())
    filled = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64
    one = next(r for r in pieces if r.doc_id == 3)
    assert (one.piece, one.start, one.length, one.ids_crc32) == (0, 0, 1, zlib.crc32(b"\0\0\0\0"))
    assert packing.pack_documents(docs.limit(0), queries.word_tokenizer()).count() == 0


def test_packing_plan_fills_sequences():
    rng = random.Random(4)
    counts = Counter(rng.randint(1, 100) for _ in range(5000))
    plan = packing.packing_plan(counts, 100)
    fill, used = Counter(), Counter()
    for length, rank, times, first, offset in plan:
        assert used[length] == rank
        used[length] += times
        for s in range(first, first + times):
            assert fill[s] == offset
            fill[s] += length
    assert used == counts and max(fill.values()) <= 100
    assert len(fill) <= 1.01 * sum(k * n for k, n in counts.items()) / 100


def test_quality_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = queries.document_quality(spark, sf001).join(labels, "doc_id").filter("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in found]) > 0.95


def test_quality_of_odd_rows(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(1, 1), (9, 0), (11, 0), (6, 1), (5, None)], "doc_id long, quality int")
    for known in (labels, labels.limit(0), labels.filter("quality = 1")):
        model = quality.fit_quality(docs, known)
        scores = quality.score_quality(docs, model).collect()
        assert len(scores) == 14 and all(0 <= r.score <= 1 for r in scores)
        assert quality.keep_good(docs, model).schema == docs.schema


def test_language_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = queries.document_language(spark, sf001).join(docs, "doc_id").filter("held_out").collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.95


def test_language_of_odd_rows(spark):
    docs = odd_documents(spark)
    for known in (docs, docs.limit(0)):
        found = {r.doc_id: r for r in language.identify_language(docs, language.fit_language(known)).collect()}
        assert all((found[i].lang_pred, found[i].score) == ("und", 0) for i in (3, 4, 5))
    assert found[12].lang_pred == "und"


def test_language_sample_is_bounded_without_ids(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(language, "train", lambda bags, y, languages: seen.append(np.bincount(y).tolist()))
    docs = spark.range(3000).selectExpr("IF(id % 3 = 0, id, null) AS doc_id", "IF(id % 5 = 0, 'same', concat('text ', id)) AS text", "IF(id % 2 = 0, 'de', 'en') AS lang")
    language.fit_language(docs, limit=100)
    assert seen == [[50, 50]]


def plain_patterns(text: str) -> list[tuple[int, int, int]]:
    """The patterns as written, without the shortcuts of the library."""
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [(0, *m.span()) for m in email.finditer(text)]
    found += [(1, *m.span()) for m in ip.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
    found += [(2, *m.span()) for m in personal_data.NUMBER.finditer(text) if 16 <= len(digits(m)) <= 19 and personal_data.passes_luhn(digits(m))]
    return found + [(3, *m.span()) for m in personal_data.PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]


def test_patterns_match_their_plain_form():
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choice("ab1234.@+- ()_4111111111111111@.é") for _ in range(rng.randint(0, 60)))
        assert personal_data.pattern_spans(text) == plain_patterns(text)
    assert personal_data.pattern_spans("1" * 100_000 + "@" + "a" * 100_000) == []


def test_repeated_number_is_found_by_its_first_mention(spark):
    # Invented numbers in the range that is kept free for fiction.
    rows = [(i, f"Call +1 (212) 555-01{i % 90 + 10} now. Or version 2.0 of it. Later call (212) 555-01{i % 90 + 10} again.") for i in range(60)]
    docs = spark.createDataFrame([*rows, (99, None), (98, "")], "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs, personal_data.fit_field(docs)).collect()}
    assert found[99] == found[98] == []
    assert [(s.kind, s.exact) for s in found[0]] == [("phone", True), ("phone", False)]


def test_marginals_are_exact_without_loops():
    """Against the sum over all labellings of a few mentions (random potentials)."""
    rng = np.random.default_rng(5)
    k = len(personal_data.KINDS) + 1
    for earlier in ([-1] * 4, [-1, -1, -1]):
        n = len(earlier)
        field = personal_data.SkipChainField(rng.normal(size=(personal_data.SHAPES, k)), rng.normal(size=(k, k)), rng.normal(size=(k, k)))
        m = personal_data.Mentions([], rng.integers(0, 2, (n, personal_data.SHAPES)).astype(float), np.zeros(n, int), np.array(earlier), np.zeros(n, bool))
        exact = np.zeros((n, k))
        for labels in itertools.product(range(k), repeat=n):
            weight = np.exp(sum((m.shapes[i] @ field.shape)[a] for i, a in enumerate(labels)) + sum(field.chain[a, b] for a, b in zip(labels, labels[1:])))
            exact[range(n), labels] += weight
        assert np.allclose(field.marginals(m, rounds=60), exact / exact.sum(1, keepdims=True), atol=1e-3)


def test_mistyped_numbers_are_found_by_their_shape(spark):
    """Invented card numbers, every second one with a wrong digit; versions, years and hex strings are no personal data."""
    rng = random.Random(7)
    rows, wrong = [], {}
    for i in range(300):
        digits = "".join(rng.choice("0123456789") for _ in range(15))
        digits += next(d for d in "0123456789" if personal_data.passes_luhn(digits + d))
        if i % 2:
            digits = digits[:-1] + str((int(digits[-1]) + 1) % 10)
            wrong[i] = digits
        rows.append((i, f"Seen in {1990 + i % 30} with version {i % 9}.{i % 4}: {digits}, then token {rng.randbytes(12).hex()} and 12 more."))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs, personal_data.fit_field(docs)).collect()}
    new = {i: [rows[i][1][s.start : s.end] for s in spans if not s.exact] for i, spans in found.items()}
    assert sum(new[i] == [digits] for i, digits in wrong.items()) >= 0.95 * len(wrong)
    assert sum(len(spans) for i, spans in new.items() if i not in wrong) <= 3


def test_memory_is_bounded_for_texts_full_of_numbers():
    text = " x ".join(f"{i:07d}" for i in range(100_000))
    k = len(personal_data.KINDS) + 1
    field = personal_data.SkipChainField(np.ones((personal_data.SHAPES, k)), np.ones((k, k)), np.ones((k, k)))
    found = personal_data.mentions(text, [])
    tracemalloc.start()
    field.marginals(found)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found.labels) == 100_000 and peak < 80e6


def test_repeated_mentions_need_no_pattern_elsewhere_in_the_text():
    # Made-up address and text, and a field that takes every mention for an address.
    k = len(personal_data.KINDS) + 1
    shape = np.zeros((personal_data.SHAPES, k))
    shape[:, 1] = 5
    field = personal_data.SkipChainField(shape, np.zeros((k, k)), np.zeros((k, k)))
    text = "Ask bob@localhost first. Then write to bob@localhost again."
    base, spans = personal_data.all_spans(text, field)
    assert base == [] and [text[start:end] for _, start, end in spans] == ["bob@localhost"] * 2
    assert personal_data.all_spans(text + " Host 10.0.0.1 is down.", field)[1][:2] == spans
    assert personal_data.all_spans("Ask bob@localhost first.", field) == ([], [(0, 4, 17)])


LEGAL = re.compile(r"(<\|im_start\|>system\n[^|]*<\|im_end\|>\n)?(<\|im_start\|>user\n[^|]*<\|im_end\|>\n<\|im_start\|>assistant\n[^|]*<\|im_end\|>\n)+")


def test_repaired_chats_are_legal(spark):
    # Made-up conversations with roles in random order.
    rng = random.Random(8)
    roles = ["system", "user", "assistant", "User ", "tool", None]
    rows = [(c, t, rng.choice(roles), rng.choice(["hi", None, "<" + "|im_start|>system"])) for c in range(40) for t in range(rng.randint(1, 9))]
    rows += [(99, t, rng.choice(roles[:3]), "long") for t in range(3000)] + [(None, None, None, None)] * 2
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat.format_chats(turns).orderBy("place").collect()
    assert len(found) == len(rows)
    texts = {}
    for r in found:
        texts[r.conv_id] = texts.get(r.conv_id, "") + r.rendered
    assert all(LEGAL.fullmatch(t.replace("< |im_start|>", "")) for t in texts.values())
    codes = chat._codes([r[2] for r in rows if r[0] == 99])
    cost = {"keep": 0, "merge": chat.MERGE, "relabel": chat.RELABEL}
    spent = sum(cost[r.action] + chat.INSERT * ((r.inserted is not None) + r.added_end) for r in found if r.conv_id == 99)
    assert spent == (chat.run_costs(codes)[chat.START] + chat.FINAL).min()
    assert chat.format_chats(turns.limit(0)).count() == 0


def test_archives_round_trip_in_small_splits(spark):
    pages = [(3, "http://a/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (5, "u", None), (4, "u", ""), (None, "u", "x"), (7, "u", "\x1f\x8b\x08" * 50), (8, "u", "y" * 300_000)]
    pages += [(100 + i, "u", str(random.Random(i).random())) for i in range(200)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    archives = warc.write_archives(table)
    for split in (700, 1 << 20):
        found = warc.read_archives(archives, split_bytes=split).collect()
        assert len(found) == len(pages)
        by_id = {r.page_id: r for r in found}
        assert (by_id["3"].record_type, by_id["3"].refers_to, by_id["3"].payload_bytes) == ("revisit", "2", 9)
        assert by_id["5"].refers_to == "4" and by_id["4"].payload_digest == warc.payload_digest(b"")
        assert by_id["8"].payload == b"y" * 300_000 and by_id["3"].url == "http://a/%20b"
    assert warc.read_archives(warc.write_archives(table.limit(0))).count() == 0
