"""Small tables with odd rows, made up for the tests, and plain versions of what the operators compute."""

from __future__ import annotations

import re

SCHEMA = "doc_id long, text string, lang string, id long, n long, document string, other_id long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SENTENCE = " ".join(f"word{i}" for i in range(40))


def odd_documents(spark):
    """Nulls, empty and very long texts, ties, repeated rows, and columns that clash with inner names."""
    texts = [
        (1, "The cat sat on the mat."), (2, "The cat sat on the mat."), (3, None), (4, ""), (5, "  \n "),
        (6, SENTENCE), (7, SENTENCE + " more"), (8, SENTENCE.upper()), (9, "x"), (None, "The cat sat on the mat."),
        (10, "long " * 30_000), (10, "long " * 30_000), (11, "q" * 60_000), (12, "日本語 Été ÉTÉ ½ ñ"),
    ]
    return spark.createDataFrame([(i, t, "en" if t else None, 7, 7, "d", 7) for i, t in texts], SCHEMA)


def words(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, (text or "").translate(LOWER))


def similar_groups(rows, size: int, num: int, den: int) -> dict:
    """Set sizes and components by comparing all pairs that share a word run."""
    sets = {}
    for key, text in rows:
        w = words(text, r"[^\x20\x09-\x0D]+")
        sets[key] = {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and both * den >= num * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {k: (len(sets[k]), find(k)) for k in sets}
