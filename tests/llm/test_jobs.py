"""The corpus jobs and the pipeline as they are run, over the small tables with odd rows."""

from __future__ import annotations

import hashlib

import corpus_pipeline
from tests.llm.helpers import similar_groups
from triplake.llm import queries


def test_pipeline_packs_what_its_stages_keep(spark, odd):
    docs = queries.table(spark, odd, "documents")
    columns, kept = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd), name.replace(" ", "-"))
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and left <= kept, name
        kept = left
    texts = [r.text or "" for r in docs.select("text").collect()]
    assert kept and len(set(texts)) == len(texts)
    packed = corpus_pipeline.run(spark, odd).select("doc_id", "sequence_id", "length").collect()
    assert {r.doc_id for r in packed} == kept
    fill: dict[int, int] = {}
    for r in packed:
        fill[r.sequence_id] = fill.get(r.sequence_id, 0) + r.length
    assert max(fill.values()) <= queries.SEQUENCE


def test_copies_and_near_duplicates_of_a_table(spark, odd):
    texts = {r.doc_id: r.text or "" for r in queries.table(spark, odd, "documents").collect()}
    copies = queries.exact_copy_groups(spark, odd).collect()
    last = {text: max(i for i, t in texts.items() if t == text) for text in texts.values()}
    assert {(r.doc_id, r.keep_id, r.text_sha256) for r in copies} == {(i, last[t], hashlib.sha256(t.encode()).hexdigest()) for i, t in texts.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.near_duplicate_groups(spark, odd).collect()}
    assert found == similar_groups(list(texts.items()), 5, 85, 100)
