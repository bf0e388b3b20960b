"""Token counts from a tokenizer compiled into a finite-state transducer.

Supports the library's byte-pair tokenizers with word ends: lower case, white space dropped,
words split into letters, single digits and runs of other signs.

A state of the transducer stands for the open end of the current word: the last characters that
a longer token could still take in, and the token that ends at each of them. A transition reads
one character and emits the change in the number of tokens, which is negative where tokens merge.
States and transitions are compiled when a text first needs them, and kept by each worker.

Text is cut into chunks that run side by side. White space leads every state to the same one, so
a chunk's map from entry state to exit state and count is constant after its first white space;
only the characters before it depend on the entry state. The maps are composed over all chunks at once:
each passes its exit on, and those that then have another entry state run their first characters again.
In text without white space this settles after a few rounds, since what a token takes in is short.

Words with characters outside the compiled alphabet (ASCII and Latin letters), with an apostrophe
or a special token's string are counted by the library itself.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.text_bytes import slices

END = "</w>"
BLANK, OUTSIDE = 0, 255
_SHIFT, _ZERO = 6, 32
_CHUNK = 512
_KEPT_STATES, _KEPT_WORDS = 120_000, 300_000


def byte_signs() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary: itself for
    visible Latin-1 characters, else the next one from U+0100 on."""
    signs, spare = [], 0x100
    for byte in range(256):
        if 33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174:
            signs.append(chr(byte))
        else:
            signs.append(chr(spare))
            spare += 1
    return signs


class Transducer:
    """The compiled tokenizer; ``path`` is its .json file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != END:
            raise ValueError(f"{path}: not a byte-pair tokenizer with word ends")
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(map(tuple, model["merges"]))}
        self.tokens = set(model["vocab"])
        bodies = {t.removesuffix(END) for t in self.tokens}
        self.openings = {b[:i] for b in bodies for i in range(1, len(b))} | {t.removesuffix(END) for t in self.tokens if t.endswith(END)}
        signs = byte_signs()
        self.alphabet, self.signs, self.letter = np.full(0x180, OUTSIDE, np.uint8), [""], [None]
        self.alphabet[[9, 10, 11, 12, 13, 32]] = BLANK
        codes: dict[str, int] = {}
        for point in [*range(33, 127), *range(0xC0, 0x180)]:
            low = chr(point).lower()
            if chr(point) == "'" or len(low) > 1 or point > 127 and not low.isalpha() or ord(low) >= 0x180:
                continue
            if low not in codes:
                codes[low] = len(self.signs)
                self.signs.append("".join(signs[b] for b in low.encode()))
                self.letter.append("letter" if low.isalpha() else "digit" if low.isdigit() else "sign")
            self.alphabet[point] = codes[low]
        self.width = len(self.signs)
        self.pairs: dict[tuple[str | None, str], bool] = {}
        self.words: dict[str, int] = {}
        self.forget()

    def forget(self) -> None:
        """Start again with the state between words only."""
        self.states = [(None, "", (None,), (0,))]
        self.numbers = {self.states[0]: 0}
        self.table = np.full((1024, self.width), -1, np.int32)

    def merged(self, parts: list[str]) -> list[str]:
        """Byte-pair merging of single signs, lowest rank first."""
        while len(parts) > 1:
            rank, i = min((self.ranks.get(pair, 1 << 30), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 30:
                break
            parts = [*parts[:i], parts[i] + parts[i + 1], *parts[i + 2 :]]
        return parts

    def follows(self, left: str | None, right: str) -> bool:
        """Whether the tokenizer leaves ``left`` and ``right`` as they are, side by side."""
        known = self.pairs.get((left, right))
        if known is None:
            body = right.removesuffix(END)
            parts = [*(left or ""), *body[:-1], body[-1] + right[len(body) :]]
            known = self.pairs[left, right] = self.merged(parts) == ([left, right] if left else [right])
        return known

    def read(self, tail: str, lasts: tuple, counts: tuple, sign: str) -> tuple[str, tuple, tuple]:
        """The open end after one more sign. ``counts`` are tokens up to each place, the last being 0."""
        for j in range(len(tail) + 1):
            token = tail[j:] + sign
            if token in self.tokens and self.follows(lasts[j], token):
                break
        else:
            raise ValueError(f"no token ends with {sign!r}")
        tail, lasts, counts = tail + sign, (*lasts, token), (*counts, counts[j] + 1)
        while tail not in self.openings:
            tail, lasts, counts = tail[1:], lasts[1:], counts[1:]
        return tail, lasts, counts

    def close(self, tail: str, lasts: tuple, counts: tuple) -> int:
        """The change in the number of tokens when the word ends here."""
        for j in range(len(tail)):
            token = tail[j:] + END
            if token in self.tokens and self.follows(lasts[j], token):
                return counts[j] + 1
        return 0

    def compile(self, state: int, code: int) -> None:
        """Fill in one transition: the next state and the emitted count, in one number."""
        kind, tail, lasts, counts = self.states[state]
        emitted = 0
        if kind and (kind == "digit" or kind != self.letter[code]):
            emitted, (kind, tail, lasts, counts) = self.close(tail, lasts, counts), self.states[0]
        after = 0
        if code != BLANK:
            for sign in self.signs[code]:
                tail, lasts, counts = self.read(tail, lasts, counts, sign)
                emitted += counts[-1]
                counts = tuple(c - counts[-1] for c in counts)
            key = (self.letter[code], tail, lasts, counts)
            after = self.numbers.get(key)
            if after is None:
                after = self.numbers[key] = len(self.states)
                self.states.append(key)
                if after >= len(self.table):
                    self.table = np.concatenate([self.table, np.full_like(self.table, -1)])
        self.table[state, code] = after << _SHIFT | emitted + _ZERO

    def step(self, states: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Advance all chunks by one character: next states and emitted counts."""
        moves = self.table[states, codes]
        if moves.min(initial=0) < 0:
            for pair in np.unique(states[moves < 0].astype(np.int64) << 8 | codes[moves < 0]):
                self.compile(int(pair) >> 8, int(pair) & 255)
            moves = self.table[states, codes]
        return moves >> _SHIFT, (moves & (1 << _SHIFT) - 1) - _ZERO

    def run(self, codes: np.ndarray) -> np.ndarray:
        """The counts emitted at each character; ``codes`` ends with white space."""
        width = -(-len(codes) // _CHUNK)
        chunks = np.zeros((width, _CHUNK), np.uint8)
        chunks.reshape(-1)[: len(codes)] = codes
        blank = chunks == BLANK
        synced = blank.any(1)
        head = np.where(synced, blank.argmax(1), _CHUNK)
        emitted = np.zeros((_CHUNK, width), np.int8)
        exits = np.zeros(width, np.int32)
        constant = np.ascontiguousarray(np.where(np.arange(_CHUNK) < head[:, None], BLANK, chunks).T)
        for i in range(_CHUNK):
            exits, emitted[i] = self.step(exits, constant[i])
        # Compose: the characters before a chunk's first white space start from the exit of the chunk before. Chunks whose
        # entry has changed run again; as different entries soon lead to the same state, few do so more than twice.
        entries = np.full(width, -1, np.int32)
        while True:
            before = np.concatenate([exits[:0], [0], exits[:-1]])[:width]
            lanes = np.flatnonzero(before != entries)
            if not len(lanes):
                break
            states = entries[lanes] = before[lanes]
            for i in range(_CHUNK):
                if not len(lanes):
                    break
                states, emitted[i, lanes] = self.step(states, chunks[lanes, i])
                open_ = head[lanes] > i
                states, lanes = states[open_], lanes[open_]
            exits[lanes] = states
        return emitted.T.reshape(-1)[: len(codes)]

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        if len(self.states) > _KEPT_STATES:
            self.forget()
        if len(self.words) > _KEPT_WORDS:
            self.words.clear()
        joined = " ".join([*texts, ""])
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where(points < 0x180, self.alphabet[np.minimum(points, 0x17F)], OUTSIDE)
        codes[:-1][(points[:-1] == ord("<")) & (points[1:] == ord("|"))] = OUTSIDE
        ends = np.cumsum([len(t) + 1 for t in texts])
        totals = np.zeros(len(texts), np.int64)
        outside = np.flatnonzero(codes == OUTSIDE)
        if len(outside):
            blanks = np.flatnonzero(codes == BLANK)
            stop = np.unique(np.searchsorted(blanks, outside))
            starts, stops = np.where(stop > 0, blanks[stop - 1] + 1, 0), blanks[stop]
            found = [joined[a:b] for a, b in zip(starts, stops)]
            new = [w for w in dict.fromkeys(found) if w not in self.words]
            self.words.update(zip(new, (len(e.ids) for e in self.library.encode_batch(new, add_special_tokens=False))))
            np.add.at(totals, np.searchsorted(ends, starts, "right"), [self.words[w] for w in found])
            for a, b in zip(starts, stops):
                codes[a:b] = BLANK
        if len(codes):
            totals += np.add.reduceat(self.run(codes), ends - [len(t) + 1 for t in texts], dtype=np.int64)
        return totals


_COMPILED: dict[str, Transducer] = {}


def compiled(path: str) -> Transducer:
    """This process's transducer for a tokenizer file, compiled once."""
    if path not in _COMPILED:
        _COMPILED[path] = Transducer(path)
    return _COMPILED[path]


def count_tokens(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its id, ``n_bytes`` (UTF-8) and ``n_tokens``, without added special tokens.

    ``tokenizer`` is the path of the tokenizer's .json file on every executor. Null counts as
    empty, with 0 tokens; repeated rows are counted each."""

    def run(batches):
        transducer = compiled(tokenizer)
        for batch in batches:
            texts = batch.column(1)
            for first, data, offsets in slices(texts):
                raw, rows = data.tobytes(), len(offsets) - 1
                tokens = transducer.count([raw[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, rows), pa.array(np.diff(offsets)), pa.array(tokens)], ["id", "n_bytes", "n_tokens"]
                )

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    counted = rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, n_bytes long, n_tokens long")
    return counted.withColumnRenamed("id", doc_id)
