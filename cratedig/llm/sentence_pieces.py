"""SentencePiece encoding and decoding of whole texts with merge-type (BPE) models.

The library starts from single characters and merges the neighbours with the best score until none merge.
Here the same pieces are found from left to right. An Aho-Corasick automaton gives the longest piece that
starts at each place. A piece may follow the one before if merging the characters of both gives these two
pieces again. If not, the next shorter piece is tried; if none is left, the place is marked in a bitfield as
one that no encoding passes, and the search goes back a piece. All neighbours of the result agree, and only
the library's own result has that property.

Two characters that stand together in no piece can never be merged. Texts are cut there, and each different
fragment of a batch is encoded once. Characters without a piece become the pieces of their bytes.

A null or empty text has no pieces but the end id, if that is asked for, and decodes to an empty text. Repeated
and very long texts are nothing special; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cratedig.llm.byte_pairs import gather
from cratedig.llm.text import PIECE_CHARS, codes, in_parts, run_hashes, send_fewer_rows, slices

SPACE_MARK = "▁"
# Stands behind each text; no character has this number.
_TEXT_END = 0x110000
_PAIR_BITS = 20
# Piece types and the model type of a model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
BPE = 2


def default_model() -> bytes:
    """The model in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of a message in Protocol Buffers' format."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, message[at:at + size]
            at += size


class Pieces:
    """The pieces of a model, and how texts are cut into them."""

    def __init__(self, model: bytes):
        import ahocorasick

        parts = list(_fields(model))
        entries = [dict(_fields(value)) for field, value in parts if field == 1]
        trainer, normalizer = ({k: v for field, value in parts if field == n for k, v in _fields(value)} for n in (2, 3))
        kinds = [e.get(3, NORMAL) for e in entries]
        if trainer.get(3) != BPE or normalizer.get(2) or normalizer.get(4, 1) or not normalizer.get(3, 1) or set(kinds) - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("only merge-type models that leave texts as they are can be used")
        self.end = trainer.get(42, 2)
        self.score = {e[1].decode(): struct.unpack("<f", e[2])[0] for e, kind in zip(entries, kinds, strict=True) if kind == NORMAL}
        self.texts = [e[1].decode() for e in entries]
        self.byte_ids = [n for n, kind in enumerate(kinds) if kind == BYTE]
        self.fits = functools.lru_cache(1 << 17)(self._fits)
        self.encode = functools.lru_cache(1 << 18)(self._encode)

        # A piece that merging never makes of its own characters can't occur.
        made = {t: n for n, t in enumerate(self.texts) if t in self.score and self.merged(t) == [t]}
        self.automaton = ahocorasick.Automaton()
        for text, n in made.items():
            self.automaton.add_word(text, (len(text), n))
        self.automaton.make_automaton()
        self.shorter = {n: next((made[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in made), None) for t, n in made.items()}
        self.sizes = [len(t) for t in self.texts]

        self.known = np.zeros(_TEXT_END + 1, dtype=bool)
        self.known[[ord(t) for t in made if len(t) == 1]] = True
        self.together = np.zeros(1 << _PAIR_BITS, dtype=bool)
        for text in made:
            points = codes(text)
            self.together[self._pair(points)] = True

        surface = {UNKNOWN: " ⁇ ".encode(), CONTROL: b""}
        data = [bytes([int(t[3:5], 16)]) if kind == BYTE else surface.get(kind, t.replace(SPACE_MARK, " ").encode()) for t, kind in zip(self.texts, kinds, strict=True)]
        self.byte_sizes = np.array([len(d) for d in data])
        self.bytes, self.byte_starts = np.frombuffer(b"".join(data), dtype=np.uint8), np.cumsum(self.byte_sizes) - self.byte_sizes

    @staticmethod
    def _pair(points: np.ndarray) -> np.ndarray:
        """A slot for each two neighbours. Others may share it, which only leaves a fragment uncut."""
        return (points[:-1] * np.uint32(8191) + points[1:]) & np.uint32((1 << _PAIR_BITS) - 1)

    def merged(self, text: str) -> list[str]:
        """The pieces that merging gives: the best score first, of equals the leftmost."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, 0
            for n in range(len(parts) - 1):
                score = self.score.get(parts[n] + parts[n + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, n
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, left: int, right: int) -> bool:
        pair = [self.texts[left], self.texts[right]]
        return self.merged("".join(pair)) == pair

    def _encode(self, text: str) -> tuple[int, ...]:
        """The ids of a fragment; a character without a piece is a fragment of its own."""
        if not self.known[ord(text[0])]:
            return tuple(self.byte_ids[b] for b in text.encode())
        longest, sizes, shorter, fits = [0] * len(text), self.sizes, self.shorter, self.fits
        for last, (size, n) in self.automaton.iter(text):
            longest[last - size + 1] = n
        ids, at, before, piece, failed = [], 0, None, longest[0], None
        while True:
            if piece is None:
                failed = failed or bytearray(len(text) // 8 + 1)
                failed[at >> 3] |= 1 << (at & 7)
                piece = ids.pop()
                before = ids[-1] if ids else None
                at -= sizes[piece]
                piece = shorter[piece]
                continue
            end = at + sizes[piece]
            if (before is None or fits(before, piece)) and not (failed and failed[end >> 3] >> (end & 7) & 1):
                ids.append(piece)
                if end == len(text):
                    return tuple(ids)
                at, before, piece = end, piece, longest[end]
            else:
                piece = shorter[piece]

    def encode_all(self, texts: list[str | None], end: bool) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in order, and the texts' offsets."""
        texts = [SPACE_MARK + t if t else "" for t in texts]
        all_ids, all_sizes = [np.zeros(0, dtype=np.int32)], [np.zeros(1, dtype=np.int64)]
        for first, last in slices(texts, PIECE_CHARS):  # equal pieces of a slice are encoded once
            text = "\n".join([*texts[first:last], ""]).replace(" ", SPACE_MARK)
            points, limits = codes(text).copy(), np.cumsum([len(t) + 1 for t in texts[first:last]])
            points[limits - 1] = _TEXT_END
            known = self.known[points]
            cut = np.append(True, ~(known[:-1] & known[1:] & self.together[self._pair(points)]))
            starts = np.flatnonzero(cut)
            ends = np.append(starts[1:], len(points))
            _, at, which = np.unique(run_hashes(points, starts, ends), return_index=True, return_inverse=True)
            closing = (self.end,) if end else ()
            found = [closing if points[a] == _TEXT_END else self.encode(text[a:b]) for a, b in zip(starts[at].tolist(), ends[at].tolist(), strict=True)]
            sizes = np.array([len(f) for f in found])
            ids = np.fromiter((n for f in found for n in f), dtype=np.int32, count=sizes.sum())
            all_ids.append(ids[gather((np.cumsum(sizes) - sizes)[which], sizes[which])])
            total = np.append(0, np.cumsum(sizes[which]))[np.searchsorted(starts, limits)]
            all_sizes.append(np.diff(total, prepend=0))
        return np.concatenate(all_ids), np.cumsum(np.concatenate(all_sizes))

    def decode(self, ids: np.ndarray) -> str:
        data = self.bytes[gather(self.byte_starts[ids], self.byte_sizes[ids])].tobytes().decode(errors="replace")
        spoken = ids[self.byte_sizes[ids] > 0][:1]
        return data[1:] if len(spoken) and self.texts[spoken[0]].startswith(SPACE_MARK) else data


@functools.lru_cache(2)
def pieces(model: bytes) -> Pieces:
    return Pieces(model)


def encoded(spark: SparkSession, text: str | Column, model: bytes | None = None, end: bool = True) -> Column:
    """A column with the ids of each text, with the end id behind them if ``end`` is set."""
    send_fewer_rows(spark)
    shared = spark.sparkContext.broadcast(model or default_model())

    @F.arrow_udf("array<int>")
    def encode(values: pa.Array) -> pa.Array:
        def part(texts: list) -> pa.Array:
            ids, limits = pieces(shared.value).encode_all(texts, end)
            return pa.ListArray.from_arrays(limits.astype(np.int32), ids)

        return in_parts(values, part)

    return encode(text)


def decoded(spark: SparkSession, ids: str | Column, model: bytes | None = None) -> Column:
    """A column with the texts that ids stand for; bytes that are not UTF-8 become replacement characters."""
    send_fewer_rows(spark)
    shared = spark.sparkContext.broadcast(model or default_model())

    @F.arrow_udf("string")
    def decode(values: pa.Array) -> pa.Array:
        table = pieces(shared.value)
        return pa.array([table.decode(v.values.to_numpy(zero_copy_only=False)) if v.is_valid else "" for v in values], type=pa.string())

    return decode(ids)
