"""Personal data found by exact patterns and by a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. A text's other
mentions with digits or an at sign are labelled by a conditional random field: neighbouring
mentions are linked in a chain, and distant ones that repeat the same address or the same last
digits share a potential, so that a number written once in full and later in short gets one label
throughout the document. Loopy belief propagation computes the labels; each mention is linked
to its previous occurrence only, which keeps the work linear.

The field is trained on the patterns' own findings. Mentions that have a pattern's form but fail its
check, such as a card number with a mistyped digit, are neither examples nor counter-examples; the field
judges them by their shape and their neighbours. Its spans are added to those of the patterns and
never replace them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.stored import stored

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match never starts inside a run of digits, so the look-behind only saves repeated attempts.
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
NUMBER = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Words with a digit or an at sign; short groups of digits that follow each other, as in phone numbers, are one mention.
MENTION = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:(?<=[0-9)-])(?<![0-9]{9}) (?=[0-9(])(?![0-9]{9})[^\s0-9@]*+[0-9]\S*+)*+")
AROUND = ".,;:!?\"'`$%&*#<>[]{}=/|~^"
SHAPES = 17
FIELDS = ("shapes", "labels", "earlier", "unsure")
Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)]
    return total % 10 == 0


def near_misses(text: str) -> list[tuple[int, int]]:
    """Start and end of what looks like an IP address or a card but fails the check of its value."""
    found = [m.span() for m in ADDRESS.finditer(text) if any(int(p.lstrip("0")[:4] or 0) > 255 for p in m[0].split("."))]
    for match in NUMBER.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and not passes_luhn(digits):
            found.append(match.span())
    return sorted(found)


def pattern_spans(text: str) -> list[Span]:
    """Exact findings as (kind's number, start, end), by kind and start, in code points. Matches of a
    kind are leftmost and do not overlap; one that fails its check is dropped."""
    found: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            found.append((0, start, match.end()))
            free = match.end()
        at = text.find("@", max(at + 1, free))
    for match in ADDRESS.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in match[0].split(".")):
            found.append((1, *match.span()))
    for match in NUMBER.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *match.span()))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(c.isdigit() for c in match[0]) <= 15:
            found.append((3, *match.span()))
    return found


@dataclass
class Mentions:
    """A text's mentions: spans, shapes, labels given by the patterns (0 where there is none), for each the
    place of its last occurrence before, or -1, and whether it fails a pattern's check only."""

    spans: list[tuple[int, int]]
    shapes: np.ndarray
    labels: np.ndarray
    earlier: np.ndarray
    unsure: np.ndarray


def _overlaps(spans: list[tuple], start: int, end: int, at: int) -> tuple[int, bool]:
    """The first of the sorted spans from ``at`` on that ends after ``start``, and whether it begins before ``end``."""
    while at < len(spans) and spans[at][1] <= start:
        at += 1
    return at, at < len(spans) and spans[at][0] < end


def mentions(text: str, known: list[Span]) -> Mentions:
    spans, shapes, labels, earlier, unsure, last = [], [], [], [], [], {}
    known, missed = sorted((a, b, kind) for kind, a, b in known), near_misses(text)
    nearest = next_miss = 0
    for match in MENTION.finditer(text):
        word = match[0].strip(AROUND)
        start = match.start() + match[0].find(word)
        end = start + len(word)
        digits = "".join(c for c in word if "0" <= c <= "9")
        nearest, inside = _overlaps(known, start, end, nearest)
        next_miss, failed = _overlaps(missed, start, end, next_miss)
        n, letters = len(digits), sum(c.isalpha() for c in word)
        shapes.append([
            1, "@" in word, word.count(".") == 3, n < 4, 4 <= n < 7, 7 <= n < 10, 10 <= n < 13, 13 <= n < 16, 16 <= n < 20, n >= 20,
            word[:1] == "+", letters > 0, letters > 3, "(" in word, "-" in word, "=" in word, " " in word,
        ])
        key = digits[-7:] if n >= 7 and "@" not in word else word.lower()
        spans.append((start, end))
        labels.append(known[nearest][2] + 1 if inside else 0)
        earlier.append(last.get(key, -1))
        unsure.append(failed and not inside)
        last[key] = len(spans) - 1
    return Mentions(spans, np.array(shapes, float).reshape(len(spans), -1), np.array(labels, int), np.array(earlier, int), np.array(unsure, bool))


@dataclass
class SkipChainField:
    """Log potentials: of a label given a shape, of neighbouring labels, and of repeated mentions."""

    shape: np.ndarray
    chain: np.ndarray
    repeat: np.ndarray

    def marginals(self, m: Mentions, rounds: int = 20) -> np.ndarray:
        """Label probabilities of each mention by damped loopy belief propagation."""
        unary = m.shapes @ self.shape
        known = m.labels > 0
        unary[known, m.labels[known]] += 20  # the patterns' findings are certain
        later = np.flatnonzero(m.earlier >= 0)
        places = np.arange(len(unary))
        # A mention has one neighbour and one occurrence on either side at most, so no place repeats within a list.
        links = [(places[:-1], places[1:], np.exp(self.chain)), (m.earlier[later], later, np.exp(self.repeat))]
        sent = [[np.zeros((len(a), unary.shape[1])) for _ in range(2)] for a, _, _ in links]

        def beliefs() -> np.ndarray:
            belief = unary.copy()
            for (a, b, _), (forth, back) in zip(links, sent):
                belief[b] += forth
                belief[a] += back
            return belief

        for _ in range(rounds):
            belief, change = beliefs(), 0.0
            for (a, b, potential), old in zip(links, sent):
                new = _message(belief[a] - old[1], potential), _message(belief[b] - old[0], potential.T)
                change = max([change, *(np.abs(n - o).max(initial=0) for n, o in zip(new, old))])
                old[:] = [0.5 * o + 0.5 * n for n, o in zip(new, old)]
            if change < 1e-4:
                break
        belief = beliefs()
        return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))


def _message(belief: np.ndarray, potential: np.ndarray) -> np.ndarray:
    """What each row's mention tells the one that it is linked to, as normalised logarithms."""
    top = belief.max(1, keepdims=True)
    told = np.log(np.exp(belief - top) @ potential)
    return told - np.logaddexp.reduce(told, axis=1, keepdims=True)


def _shared_labels(m: Mentions) -> Mentions:
    """The patterns' labels, also for mentions that repeat a labelled one in a form no pattern has."""
    labels = m.labels.copy()
    for order in (range(len(labels)), reversed(range(len(labels)))):
        for i in order:
            j = m.earlier[i]
            if j >= 0 and (labels[i] == 0) != (labels[j] == 0):
                labels[i] = labels[j] = max(labels[i], labels[j])
    return Mentions(m.spans, m.shapes, labels, m.earlier, m.unsure & (labels == 0))


def train_field(sample: list[Mentions], steps: int = 300) -> SkipChainField:
    """Piecewise training: a softmax regression for shapes, smoothed log ratios for the two links."""
    k = len(KINDS) + 1
    filled = [_shared_labels(m) for m in sample if len(m.labels)]
    if not filled:
        return SkipChainField(np.zeros((SHAPES, k)), np.zeros((k, k)), np.zeros((k, k)))
    x, y = np.concatenate([m.shapes[~m.unsure] for m in filled]), np.concatenate([m.labels[~m.unsure] for m in filled])
    if not len(y):
        return SkipChainField(np.zeros((SHAPES, k)), np.zeros((k, k)), np.zeros((k, k)))
    weights, target = np.zeros((x.shape[1], k)), np.eye(k)[y]
    for _ in range(steps):
        logits = x @ weights
        chance = np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))
        weights -= 0.5 * (x.T @ (chance - target) / len(x) + 1e-4 * weights)
    share = (np.bincount(y, minlength=k) + 1) / (len(y) + k)

    def link(pairs: list[tuple[Mentions, np.ndarray, np.ndarray]], prior: float) -> np.ndarray:
        counts = prior * (np.outer(share, share) + np.diag(share))
        for m, a, b in pairs:
            sure = ~(m.unsure[a] | m.unsure[b])
            np.add.at(counts, (m.labels[a[sure]], m.labels[b[sure]]), 1)
        counts = counts + counts.T
        return np.clip(np.log(counts / counts.sum() / np.outer(share, share)), -4, 4)

    chain = link([(m, np.arange(len(m.labels) - 1), np.arange(1, len(m.labels))) for m in filled], 10)
    repeats = [(m, m.earlier[later], later) for m in filled for later in [np.flatnonzero(m.earlier >= 0)]]
    return SkipChainField(weights, chain, link(repeats, 1))


def all_spans(text: str, field: SkipChainField, least: float = 0.8) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and all spans with the mentions that the field adds: those that overlap no pattern's span
    and have a kind's label with a probability of at least ``least``."""
    base = pattern_spans(text)
    m = mentions(text, base)
    if (m.labels > 0).all():
        return base, base
    chance = field.marginals(m)
    label = chance.argmax(1)
    new = (m.labels == 0) & (label > 0) & (chance.max(1) >= least)
    return base, sorted([*base, *((int(label[i]) - 1, *m.spans[i]) for i in np.flatnonzero(new))])


def fit_field(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", limit: int = 5_000) -> SkipChainField:
    """Train on at most ``limit`` documents with a digit or an at sign, the same ones in every run."""
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).filter(F.col("text").rlike("[0-9@]"))
    ids = stored(rows.select("id").orderBy(F.xxhash64("id"), "id").limit(limit), "sample")

    def run(batches):
        for batch in batches:
            found = [mentions(t, pattern_spans(t)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([getattr(m, f).astype(np.int32).tobytes() for m in found], pa.binary()) for f in FIELDS)],
                ["id", *FIELDS],
            )

    schema = ", ".join([f"id {dict(rows.dtypes)['id']}", *(f"{f} binary" for f in FIELDS)])
    found = rows.join(F.broadcast(ids), "id", "left_semi").mapInArrow(run, schema).collect()
    found.sort(key=lambda r: (r.id is None, r.id, r.shapes))
    read = lambda b: np.frombuffer(b, np.int32)
    return train_field([Mentions([], read(r.shapes).reshape(-1, SHAPES).astype(float), read(r.labels), read(r.earlier), read(r.unsure).astype(bool)) for r in found])


def find_personal_data(docs: DataFrame, field: SkipChainField, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its id and ``spans``: kind, start and end in code points, and ``exact`` for those of the
    patterns, ordered by kind (as in ``KINDS``) and start. Null and empty texts have none."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("exact", pa.bool_())])

    def run(batches):
        for batch in batches:
            found = []
            for value in batch.column(1).to_pylist():
                base, spans = all_spans(value, field) if value else ([], [])
                exact = set(base)
                found.append([{"kind": KINDS[s[0]], "start": s[1], "end": s[2], "exact": s in exact} for s in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["id", "spans"])

    # Texts without a digit or an at sign cannot match and stay out of Python.
    worth = F.when(F.col(text).rlike("[0-9@]"), F.col(text))
    rows = docs.select(F.col(doc_id).alias("id"), worth.alias("text"))
    schema = f"id {dict(rows.dtypes)['id']}, spans array<struct<kind: string, start: bigint, end: bigint, exact: boolean>>"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", doc_id)
