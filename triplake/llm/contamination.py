"""Benchmark decontamination with a positional inverted index.

A benchmark item is cut into windows of consecutive words. The index holds postings of
the corpus for the two rarest terms of each window, counted over the whole corpus. The two
lists are intersected at the distance that the terms have in the window, so frequent words
never produce candidates. The words around the rarest term, kept with its postings, then
confirm the rest of the window. Only DataFrame functions are used.

Words are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z lower-cased.
Null and empty texts have no words. Rows that repeat an id with another text are told apart
by a hash of the text; wholly repeated rows get the same figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.llm.stored import broadcast_if_small, stored

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WINDOW = 13
SLOP = 5


def words(text: Column) -> Column:
    """The words of a text in their own case."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def phrase(parts: Column) -> Column:
    """Words joined by single blanks, with only A-Z lower-cased."""
    return F.translate(F.array_join(parts, " "), UPPER, LOWER)


def benchmark_windows(benchmark: DataFrame, item_id: str = "item_id", text: str = "text", size: int = WINDOW) -> DataFrame:
    """Each distinct window with the items that hold it: ``phrase``, ``terms``, ``items``.
    An item with fewer than ``size`` words, but not none, is one window."""
    items = benchmark.select(F.col(item_id).alias("item"), words(F.col(text)).alias("w")).filter(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    return (
        items.select("item", "w", F.explode(starts).alias("s"))
        .select("item", F.slice("w", F.col("s"), size).alias("w"))
        .groupBy(phrase(F.col("w")).alias("phrase"))
        .agg(F.collect_set("item").alias("items"))
        .withColumn("terms", F.transform(F.split("phrase", " "), F.lower))
    )


def _keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("text_hash"), words(F.col(text)).alias("w"))


def rarest_terms(docs: DataFrame, windows: DataFrame, text: str = "text") -> DataFrame:
    """``windows`` plus ``term``, the term of each that is rarest in the whole corpus, its ``offset`` in the
    window, ``next_term``, the next rarest, and its ``distance`` from the rarest; ties go to the term that
    sorts first. In a window of one word both are the same."""
    offered = windows.select("phrase", F.posexplode("terms").alias("offset", "term"))
    vocabulary = broadcast_if_small(stored(offered.select("term").distinct(), "terms"))
    counts = (
        docs.select(F.explode(words(F.col(text))).alias("word"))
        .select(F.lower("word").alias("term"))
        .join(vocabulary, "term")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ranked = (
        offered.join(counts, "term", "left")
        .groupBy("phrase")
        .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term", "offset"))).alias("ranked"))
        .select("phrase", F.get("ranked", F.lit(0)).alias("first"), F.get("ranked", F.least(F.size("ranked") - 1, F.lit(1))).alias("next"))
    )
    return windows.join(ranked, "phrase").select(
        "phrase", "items", "terms", "first.term", "first.offset",
        F.col("next.term").alias("next_term"), (F.col("next.offset") - F.col("first.offset")).alias("distance"),
    )


def index_terms(docs: DataFrame, terms: DataFrame, doc_id: str = "doc_id", text: str = "text", reach: int = WINDOW + SLOP - 1) -> DataFrame:
    """Positional postings of the windows' two rarest terms over every document: ``term``, ``doc``,
    ``text_hash``, ``position`` (from 0) and ``rarest``. Those of a window's rarest term also have ``before``
    and ``around`` (up to ``reach`` words to either side, the term itself at index ``before``)."""
    named = terms.select("term", F.lit(True).alias("rarest")).union(terms.select("next_term", F.lit(False)))
    wanted = broadcast_if_small(stored(named.groupBy("term").agg(F.max("rarest").alias("rarest")), "anchors"))
    before = F.least(F.col("position"), F.lit(reach))
    # The surroundings are cut before the join, so that a word never carries its whole document.
    places = _keyed(docs, doc_id, text).select("doc", "text_hash", "w", F.posexplode("w").alias("position", "word")).select(
        F.lower("word").alias("term"), "doc", "text_hash", "position", before.alias("before"),
        F.slice("w", F.col("position") - before + 1, before + reach + 1).alias("around"),
    )
    return places.join(wanted, "term").withColumn("around", F.when(F.col("rarest"), F.col("around")))


def intersected(index: DataFrame, windows: DataFrame) -> DataFrame:
    """Postings of the windows' rarest terms where the next rarest term stands at its distance, with
    ``next_term`` and ``distance``. Windows that overlap mostly share both terms and are looked up once."""
    pairs = broadcast_if_small(stored(windows.select("term", "next_term", "distance").distinct(), "pairs"))
    other = index.select(
        F.col("term").alias("other_term"), F.col("doc").alias("other_doc"),
        F.col("text_hash").alias("other_hash"), F.col("position").alias("other_position"),
    )
    meets = (
        F.col("doc").eqNullSafe(F.col("other_doc")) & (F.col("text_hash") == F.col("other_hash"))
        & (F.col("next_term") == F.col("other_term")) & (F.col("position") + F.col("distance") == F.col("other_position"))
    )
    return index.filter("rarest").join(pairs, "term").join(other, meets, "left_semi")


def phrase_matches(index: DataFrame, windows: DataFrame) -> DataFrame:
    """Exact occurrences of windows: ``doc``, ``text_hash``, ``start``, ``length``, ``items``."""
    length = F.size("terms")
    found = phrase(F.slice("around", F.col("before") - F.col("offset") + 1, length))
    return (
        intersected(index, windows)
        .join(broadcast_if_small(windows), ["term", "next_term", "distance"])
        .filter((F.col("before") >= F.col("offset")) & (F.size("around") >= F.col("before") - F.col("offset") + length))
        .filter(found == F.col("phrase"))
        .select("doc", "text_hash", (F.col("position") - F.col("offset")).alias("start"), length.alias("length"), "items")
    )


def proximity_matches(index: DataFrame, windows: DataFrame, slop: int = SLOP) -> DataFrame:
    """Places of a window's rarest term where all terms of the window stand, in any order, within
    as many consecutive words as the window has and ``slop`` more: ``doc``, ``text_hash``,
    ``position``, ``items``. The index must reach as far as that span, less one word."""
    span = F.size("terms") + slop
    first = F.greatest(F.col("before") - span + 1, F.lit(0))
    places = index.filter("rarest").select("term", "doc", "text_hash", "position", "before", F.transform("around", F.lower).alias("near"))
    return (
        places.join(broadcast_if_small(windows), "term")
        .filter(F.forall("terms", lambda term: F.array_contains("near", term)))
        .filter(F.exists(F.sequence(first, F.col("before")), lambda start: F.size(F.array_except("terms", F.slice("near", start + 1, span))) == 0))
        .select("doc", "text_hash", "position", "items")
    )


def _item_lists(matches: DataFrame) -> DataFrame:
    """Per document the sorted ids, as text, of the items matched."""
    key = ["doc", "text_hash"]
    return (
        matches.select(*key, F.explode("items").alias("item")).distinct()
        .groupBy(*key).agg(F.array_sort(F.collect_list(F.col("item").cast("string"))).alias("items"))
    )


def contamination(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text", size: int = WINDOW, share: int = 20, slop: int | None = None,
) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``items``
    (sorted ids, as text, of the items found) and ``contaminated``: at least one word in
    ``share`` is hit. With ``slop`` also ``near_items``: the items of which all terms of a window
    stand close together in any order (see ``proximity_matches``)."""
    windows = stored(benchmark_windows(benchmark, item_id, item_text, size), "windows")
    anchored = stored(rarest_terms(docs, windows, text), "anchored")
    index = stored(index_terms(docs, anchored, doc_id, text, size + (slop or 0) - 1), "postings")
    hits = stored(phrase_matches(index, anchored), "hits")
    key = ["doc", "text_hash"]
    end = F.col("start") + F.col("length")
    earlier = Window.partitionBy(*key).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = (
        hits.groupBy(*key, "start").agg(F.max("length").alias("length"))
        .withColumn("from", F.greatest(F.col("start"), F.max(end).over(earlier)))
        .groupBy(*key).agg(F.sum(F.greatest(end - F.col("from"), F.lit(0))).alias("n_hit"))
    )
    found = covered.join(_item_lists(hits), key, "left").select(F.col("doc").alias("d"), F.col("text_hash").alias("h"), "n_hit", "items")
    rows = _keyed(docs, doc_id, text).select("doc", "text_hash", F.size("w").cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    same = F.col("doc").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h"))
    near = []
    if slop is not None:
        close = _item_lists(proximity_matches(index, anchored, slop)).toDF("near_doc", "near_hash", "near_items")
        rows = rows.join(close, F.col("doc").eqNullSafe(F.col("near_doc")) & (F.col("text_hash") == F.col("near_hash")), "left")
        near = [F.coalesce("near_items", F.array().cast("array<string>")).alias("near_items")]
    return rows.join(found, same, "left").select(
        F.col("doc").alias(doc_id), "text_hash", "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * share >= F.col("n_words"))).alias("contaminated"),
        *near,
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without the contaminated ones; columns unchanged."""
    bad = contamination(docs, benchmark, doc_id, text).filter("contaminated")
    bad = stored(bad.select(F.col(doc_id).alias("bad_id"), F.col("text_hash").alias("bad_hash")).distinct(), "contaminated")
    same = docs[doc_id].eqNullSafe(bad["bad_id"]) & (F.xxhash64(docs[text]) == bad["bad_hash"])
    return docs.join(bad, same, "left_anti")
