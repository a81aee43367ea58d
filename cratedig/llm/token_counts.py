"""Token counts of whole texts from a tokenizer that is compiled to a finite-state transducer.

The tokenizer is a byte-pair encoder that lower-cases, drops white space and marks word ends. Reading a
word byte by byte, its best encoding so far depends only on a short window of what came before: the part
that a longer token may still take in, and the last token at each place of it. Such windows are the
states. Each transition is annotated with the change of the number of tokens, so a word's count is the sum
along its path. Transitions are deterministic and are compiled when a word first needs them, which takes a
look at a few tokens; from then on, all words of a batch move along their paths together, one array
operation a byte.

A text can be cut anywhere. Each chunk maps the state that it is entered in to the state that it is left in
and a number of tokens. Chunks at a word's start are entered in the start state. Longer words have several
chunks, which are run side by side from an assumed state, and again where the chunk before ends in another
one. The counts of the chunks then add up to those of the texts by a prefix sum.

A null text counts as empty. The strings of special tokens in a text count as one token each.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cratedig.llm.byte_pairs import gather, pre_tokens
from cratedig.llm.text import codes, run_hashes, send_fewer_rows, slices

WORD_END = "</w>"
# Bytes of a chunk.
CHUNK = 64
# A transducer that has grown to so many transitions starts afresh, which bounds its memory.
MOST_TRANSITIONS = 4_000_000


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def default_tokenizer() -> str:
    """The word-based vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


class Transducer:
    """States and annotated transitions, compiled as words need them."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        self.order = {pair: n for n, pair in enumerate(merges)}
        self.tokens = {a + b for a, b in merges}
        bare = {t.removesuffix(WORD_END) for t in self.tokens}
        self.openings = {t[:n] for t in bare for n in range(1, len(t))}
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.letters = _letters()
        self.neighbours: dict[tuple[str, str], bool] = {}
        self._reset()

    def _reset(self) -> None:
        # A state is what a longer token may still take in, with the last token and the number of tokens at
        # each place of it, counted from the number now.
        self.states = [("", (None,), (0,))]
        self.number = {self.states[0]: 0}
        self.keys, self.next, self.change = (np.zeros(0, dtype=np.int64) for _ in range(3))

    def _encoded(self, symbols: list[str]) -> list[str]:
        while len(symbols) > 1:
            best = min(range(len(symbols) - 1), key=lambda n: self.order.get((symbols[n], symbols[n + 1]), len(self.order)))
            if (symbols[best], symbols[best + 1]) not in self.order:
                break
            symbols[best:best + 2] = [symbols[best] + symbols[best + 1]]
        return symbols

    def _neighbours(self, left: str, right: str) -> bool:
        """Whether two tokens stay apart next to each other."""
        if (left, right) not in self.neighbours:
            bare = right.removesuffix(WORD_END)
            symbols = list(left + bare)
            symbols[-1] += right[len(bare):]
            self.neighbours[left, right] = self._encoded(symbols) == [left, right]
        return self.neighbours[left, right]

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        """Where a byte leads from a state, and by how much it changes the number of tokens; 256 more is a last byte."""
        window, last, counts = self.states[state]
        end = WORD_END if symbol >= 256 else ""
        window += self.letters[symbol & 255]
        for start in range(len(window)):
            token = window[start:] + end
            if (token in self.tokens or start == len(window) - 1) and (last[start] is None or self._neighbours(last[start], token)):
                break
        change = counts[start] + 1
        if end:
            return 0, change
        last, counts = (*last, token), (*counts, change)
        cut = next(n for n in range(len(window) + 1) if window[n:] in self.openings or n == len(window))
        found = (window[cut:], last[cut:], tuple(c - change for c in counts[cut:]))
        if found not in self.number:
            self.number[found] = len(self.states)
            self.states.append(found)
        return self.number[found], change

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = states << 9 | symbols
        at = np.searchsorted(self.keys, keys)
        missing = np.append(self.keys, -1)[at] != keys
        if missing.any():
            new = np.unique(keys[missing])
            made = np.array([self._compile(k >> 9, k & 511) for k in new.tolist()], dtype=np.int64)
            place = np.searchsorted(self.keys, new)
            self.keys = np.insert(self.keys, place, new)
            self.next, self.change = np.insert(self.next, place, made[:, 0]), np.insert(self.change, place, made[:, 1])
            at = np.searchsorted(self.keys, keys)
        return self.next[at], self.change[at]

    def count(self, data: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """The number of tokens of each word ``data[limits[i]:limits[i + 1]]``."""
        if len(self.keys) > MOST_TRANSITIONS:
            self._reset()
        symbols = data.astype(np.int64)
        symbols[limits[1:] - 1] += 256
        chunks = -(-np.diff(limits) // CHUNK)
        word = np.repeat(np.arange(len(chunks)), chunks)
        place = np.arange(len(word)) - (np.cumsum(chunks) - chunks)[word]
        starts = limits[word] + place * CHUNK
        sizes = np.minimum(limits[word + 1] - starts, CHUNK)
        entered, left, tokens = (np.zeros(len(word), dtype=np.int64) for _ in range(3))
        run = np.argsort(-sizes, kind="stable")
        while len(run):
            state, total = entered[run], np.zeros(len(run), dtype=np.int64)
            for n in range(sizes[run[0]]):
                on = np.searchsorted(-sizes[run], -n)  # chunks are in order of length, so these still have bytes
                state[:on], change = self._step(state[:on], symbols[starts[run[:on]] + n])
                total[:on] += change
            left[run], tokens[run] = state, total
            after = np.flatnonzero((place > 0) & (entered != np.append(0, left[:-1])))
            entered[after] = left[after - 1]
            run = after[np.argsort(-sizes[after], kind="stable")]
        sums = np.append(0, np.cumsum(tokens))
        return sums[np.cumsum(chunks)] - sums[np.cumsum(chunks) - chunks]


@functools.lru_cache(2)
def transducer(tokenizer: str) -> Transducer:
    return Transducer(tokenizer)


def count_tokens(texts: list[str | None], machine: Transducer) -> np.ndarray:
    """The number of tokens of each text."""
    special = np.zeros(len(texts), dtype=np.int64)
    values = []
    for n, text in enumerate(texts):
        text = text or ""
        if "<" in text:
            text, special[n] = machine.special.subn("\n", text)
        values.append(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
    hashes, offsets, distinct, sizes = [], [np.zeros(1, dtype=np.int64)], [], []
    for first, last in slices(values):
        points, limits = codes("\n".join(values[first:last]) + "\n"), np.cumsum([len(t) + 1 for t in values[first:last]])
        starts, ends = pre_tokens(points, limits, blanks=False)
        own = run_hashes(points, starts, ends)
        at = np.unique(own, return_index=True)[1]
        hashes.append(own)
        offsets.append(np.diff(np.searchsorted(starts, limits), prepend=0))
        sizes.append(ends[at] - starts[at])
        distinct.append(points[gather(starts[at], sizes[-1])])
    if not hashes or not sum(map(len, hashes)):
        return special
    points, size = np.concatenate(distinct), np.concatenate(sizes)
    begin = np.cumsum(size) - size
    known, at = np.unique(run_hashes(points, begin, begin + size), return_index=True)
    points = points[gather(begin[at], size[at])]
    width = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
    limits = np.append(0, np.cumsum(width))[np.append(0, np.cumsum(size[at]))]
    counts = machine.count(np.frombuffer(points.tobytes().decode("utf-32-le").encode(), dtype=np.uint8), limits)
    sums = np.append(0, np.cumsum(counts[np.searchsorted(known, np.concatenate(hashes))]))
    return special + np.diff(sums[np.cumsum(np.concatenate(offsets))])


def token_count(spark: SparkSession, text: str | Column, tokenizer: str | None = None) -> Column:
    """A column with the number of tokens of each text, without any that mark its begin or end."""
    send_fewer_rows(spark)
    shared = spark.sparkContext.broadcast(tokenizer or default_tokenizer())

    @F.arrow_udf("long")
    def counted(values: pa.Array) -> pa.Array:
        machine, step = transducer(shared.value), 2048
        parts = [count_tokens(values[n:n + step].to_pylist(), machine) for n in range(0, len(values), step)]
        return pa.array(np.concatenate(parts) if parts else [], type=pa.int64())

    return counted(text)
