"""Byte-level byte-pair encoding and decoding of whole texts.

A text is split into pre-tokens, and in each the neighbouring pair with the lowest rank is merged until no
pair has a rank. All different pre-tokens of a batch are encoded together as one linked list of bytes. A
bucket per rank holds the positions where that merge may apply, and a bitmap in three levels finds the
lowest rank that has any. Positions whose pair has changed since are skipped when their bucket comes up.
All of a bucket's merges are then made at once. The work follows the number of merges, so a pre-token of a
million characters costs no more per character than a short one.

Ids travel as binary values of little-endian unsigned 32-bit integers. A null or empty text has no ids and
decodes to no bytes.
"""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cratedig.llm.text import LETTER, NUMBER, OTHER, SPACE, char_classes, codes, run_hashes, send_fewer_rows, slices

NO_RANK = 1 << 30
# Stands between pre-tokens in the list and is part of no pair.
GAP = (1 << 16) - 1
# What an apostrophe takes from the letters after it.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
_TEXT_END = 9
SLOT_BITS = 21


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def default_ranks() -> bytes:
    """The ranks of the multilingual vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


class Merges:
    """The tokens of a rank file and which pairs of them merge."""

    def __init__(self, ranks: bytes):
        rank_of = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = [b""] * (max(rank_of.values()) + 1)
        for token, rank in rank_of.items():
            self.tokens[rank] = token
        if len(self.tokens) > GAP:
            raise ValueError(f"a vocabulary can have {GAP} tokens at most")
        self.of_byte = np.array([rank_of[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = {}
        for token, rank in rank_of.items():
            for cut in range(1, len(token)):
                left, right = rank_of.get(token[:cut]), rank_of.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 16 | right] = rank
        self.keys = np.array(sorted(pairs), dtype=np.uint32)
        self.ranks = np.array([pairs[k] for k in self.keys.tolist()], dtype=np.int32)
        # Most pairs don't merge, and a slot of their own or an empty one tells so at once.
        slot = self._slot(self.keys)
        self.at = np.full(1 << SLOT_BITS, -1, dtype=np.int32)
        self.at[slot] = np.arange(len(slot))
        self.crowded = np.bincount(slot, minlength=1 << SLOT_BITS) > 1
        # After most merges only later ones can follow, so all places can merge at once. The rest must go one by one.
        least = np.full(len(self.tokens), NO_RANK)
        np.minimum.at(least, self.keys >> np.uint32(16), self.ranks)
        np.minimum.at(least, self.keys & np.uint32(GAP), self.ranks)
        self.together = least > np.arange(len(least))
        sizes = np.array([len(t) for t in self.tokens])
        self.bytes, self.starts, self.sizes = np.frombuffer(b"".join(self.tokens), dtype=np.uint8), np.cumsum(sizes) - sizes, sizes

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.uint32) << np.uint32(16) | right.astype(np.uint32)
        slot = self._slot(key)
        at = self.at[slot]
        found = np.where((at >= 0) & (self.keys[at] == key), self.ranks[at], np.int32(NO_RANK))
        more = np.flatnonzero(self.crowded[slot])  # the few whose slot holds several pairs
        if len(more):
            at = np.minimum(np.searchsorted(self.keys, key[more]), len(self.keys) - 1)
            found[more] = np.where(self.keys[at] == key[more], self.ranks[at], np.int32(NO_RANK))
        return found

    @staticmethod
    def _slot(key: np.ndarray) -> np.ndarray:
        return (key * np.uint32(2654435769)) >> np.uint32(32 - SLOT_BITS)


@functools.lru_cache(2)
def merges(ranks: bytes) -> Merges:
    return Merges(ranks)


class RankQueue:
    """Positions by rank, lowest rank first; three levels of 64-bit words mark the ranks that have any."""

    def __init__(self):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.levels = [[0] * 4096, [0] * 64, [0]]

    def push(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        kept = np.flatnonzero(ranks < NO_RANK)
        if not len(kept):
            return
        kept = kept[np.argsort(ranks[kept])]
        positions, ranks = positions[kept], ranks[kept]
        edges = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for first, last, rank in zip(edges[:-1], edges[1:], ranks[edges[:-1]].tolist(), strict=True):
            if rank not in self.buckets:
                self.buckets[rank] = []
                at = rank
                for level in self.levels:
                    level[at >> 6] |= 1 << (at & 63)
                    at >>= 6
            self.buckets[rank].append(positions[first:last])

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank and its positions, in order."""
        if not self.levels[2][0]:
            return None
        rank = 0
        for level in reversed(self.levels):
            word = level[rank]
            rank = rank << 6 | (word & -word).bit_length() - 1
        at = rank
        for level in self.levels:
            level[at >> 6] &= ~(1 << (at & 63))
            if level[at >> 6]:
                break
            at >>= 6
        positions = np.sort(np.concatenate(self.buckets.pop(rank)))
        again = np.flatnonzero(positions[1:] == positions[:-1])
        return rank, np.delete(positions, again) if len(again) else positions


def merge_all(data: np.ndarray, limits: np.ndarray, table: Merges) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each byte string ``data[limits[i]:limits[i + 1]]``, and their offsets."""
    sizes = np.diff(limits)
    count = len(sizes)
    ids = np.full(len(data) + count + 1, GAP, dtype=np.int32)
    owner = np.repeat(np.arange(count), sizes)
    ids[np.arange(len(data)) + owner + 1] = table.of_byte[data]
    after, before = np.arange(1, len(ids) + 1, dtype=np.int32), np.arange(-1, len(ids) - 1, dtype=np.int32)
    rank_at = np.append(table.rank(ids[:-1], ids[1:]), np.int32(NO_RANK))
    queue = RankQueue()
    queue.push(np.arange(len(ids), dtype=np.int32), rank_at)
    while entry := queue.pop():
        rank, left = entry
        left = left[rank_at[left] == rank]
        if not len(left):
            continue
        if table.together[rank]:
            # In a chain of overlapping pairs every other one merges, from the left.
            place = np.arange(len(left))
            follows = np.append(False, after[left[:-1]] == left[1:])
            left = left[(place - np.maximum.accumulate(np.where(follows, 0, place))) % 2 == 0]
        else:
            word = np.searchsorted(limits[1:] + np.arange(1, count + 1), left)
            first = np.append(True, word[1:] != word[:-1])
            queue.push(left[~first], np.full(np.count_nonzero(~first), rank, dtype=np.int32))
            left = left[first]
        right = after[left]
        ids[left], ids[right], rank_at[right] = rank, -1, NO_RANK
        after[left] = after[right]
        before[after[right]] = left
        changed = np.concatenate([left, before[left]])
        rank_at[changed] = table.rank(ids[changed], ids[after[changed]])
        queue.push(changed, rank_at[changed])
    kept = (ids >= 0) & (ids != GAP)
    total = np.append(0, np.cumsum(kept))
    return ids[kept], total[np.append(limits + np.arange(count + 1), len(ids))[:count + 1]]


def gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all ranges ``start:start + size``, one range after another."""
    ends = np.cumsum(sizes)
    total = ends[-1] if len(ends) else 0
    kind = np.int32 if total < 1 << 31 and (not len(starts) or starts.max() < 1 << 30) else np.int64
    out = np.repeat((starts - ends + sizes).astype(kind), sizes)
    out += np.arange(total, dtype=kind)
    return out


def pre_tokens(points: np.ndarray, limits: np.ndarray, blanks: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the pre-tokens of texts whose code points stand together.

    ``limits`` has the position after each text and the mark behind it. A pre-token is an apostrophe with an
    English ending, or a run of letters, of numbers or of other signs with one blank before it. White space
    that no run takes is one pre-token, or two if its last character is a sign of its own before a run.
    Without ``blanks``, all white space is dropped and each number character is a pre-token.
    """
    kinds = char_classes()[points]
    kinds[limits - 1] = _TEXT_END
    edge = np.append(True, kinds[1:] != kinds[:-1])
    starts = np.flatnonzero(edge)
    kind = kinds[starts]
    before_run = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != _TEXT_END)) + 1
    if blanks:
        edge[starts[before_run] - 1] = True
        blank = points[starts[before_run] - 1] == 32
        edge[starts[before_run[blank]]] = False
    else:
        edge |= kinds == NUMBER
    alone = np.flatnonzero((kind[:-1] == OTHER) & (kind[1:] == LETTER))
    alone = starts[alone[(points[starts[alone]] == 39) & (starts[alone + 1] == starts[alone] + 1)]]
    alone = alone[edge[alone]]
    if len(alone):
        padded = np.append(points, [0, 0])
        for ending in ENDINGS:
            match = np.ones(len(alone), dtype=bool)
            for n, letter in enumerate(ending, 1):
                match &= padded[alone + n] == ord(letter)
            edge[alone[match] + 1] = False
            edge[alone[match] + 1 + len(ending)] = True
    starts = np.flatnonzero(edge)
    ends = np.append(starts[1:], len(points))
    inside = (kinds[starts] != _TEXT_END) & (blanks | (kinds[starts] != SPACE))
    return starts[inside], ends[inside]


def encode(texts: list[str | None], table: Merges) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in order, and the texts' offsets."""
    values = [t or "" for t in texts]
    hashes, counts, found = [np.zeros(0, dtype=np.uint64)], [np.zeros(1, dtype=np.int64)], {}
    new_text, new_hash, new_size = [], [], []
    for first, last in slices(values):
        text = "\n".join(values[first:last]) + "\n"
        points, limits = codes(text), np.cumsum([len(t) + 1 for t in values[first:last]])
        starts, ends = pre_tokens(points, limits)
        own = run_hashes(points, starts, ends)
        hashes.append(own)
        counts.append(np.diff(np.searchsorted(starts, limits), prepend=0))
        seen, at = np.unique(own, return_index=True)
        new_hash.append(seen)
        places = gather(starts[at], ends[at] - starts[at])
        new_text.append(points[places])
        new_size.append(ends[at] - starts[at])
    hashes, offsets = np.concatenate(hashes), np.cumsum(np.concatenate(counts))
    if not len(hashes):
        return np.zeros(0, dtype=np.uint32), np.zeros(len(texts) + 1, dtype=np.int64)
    known, at = np.unique(np.concatenate(new_hash), return_index=True)
    sizes, points = np.concatenate(new_size), np.concatenate(new_text)
    points = points[gather((np.cumsum(sizes) - sizes)[at], sizes[at])]
    width = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
    data = np.frombuffer(points.tobytes().decode("utf-32-le").encode(), dtype=np.uint8)
    limits = np.append(0, np.cumsum(width))[np.append(0, np.cumsum(sizes[at]))]
    ids, id_limits = merge_all(data, limits, table)
    token = np.searchsorted(known, hashes)
    lengths = np.diff(id_limits)[token]
    ends = np.append(0, np.cumsum(lengths))
    return ids.astype(np.uint32)[gather(id_limits[token], lengths)], ends[offsets]


def decode(ids: np.ndarray, table: Merges) -> bytes:
    return table.bytes[gather(table.starts[ids], table.sizes[ids])].tobytes()


def _binary(data: bytearray, limits: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(limits) - 1, [None, pa.py_buffer(limits.astype(np.int32)), pa.py_buffer(data)])


def _encoded_batch(values: pa.Array, table: Merges) -> pa.Array:
    """The packed ids of a batch; its different pre-tokens share the merging."""
    ids, limits = encode(values.to_pylist(), table)
    return _binary(bytearray(memoryview(ids.astype("<u4", copy=False)).cast("B")), limits * 4)


def _decoded_batch(values: pa.Array, table: Merges) -> pa.Array:
    data, sizes = bytearray(), [0]
    for value in values:
        packed = value.as_buffer() if value.is_valid else b""
        text = decode(np.frombuffer(packed, dtype="<u4"), table)
        data += text
        sizes.append(len(text))
    return _binary(data, np.cumsum(sizes))


def encoded(spark: SparkSession, text: str | Column, ranks: bytes | None = None) -> Column:
    """A column with the ids of each text, packed as little-endian unsigned 32-bit integers."""
    send_fewer_rows(spark)
    shared = spark.sparkContext.broadcast(ranks or default_ranks())

    @F.arrow_udf("binary")
    def pack(values: pa.Array) -> pa.Array:
        return _encoded_batch(values, merges(shared.value))

    return pack(text)


def decoded(spark: SparkSession, ids: str | Column, ranks: bytes | None = None) -> Column:
    """A column with the bytes that packed ids stand for."""
    send_fewer_rows(spark)
    shared = spark.sparkContext.broadcast(ranks or default_ranks())

    @F.arrow_udf("binary")
    def unpack(values: pa.Array) -> pa.Array:
        return _decoded_batch(values, merges(shared.value))

    return unpack(ids)
