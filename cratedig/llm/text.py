"""Array form of text: words of many texts found and hashed at once, inside a task.

Python loops over words cost about a microsecond each, which a corpus of billions of words can't
afford. These helpers turn a bounded slice of texts into one array of code points and find and hash
all its words with a few passes over that array.
"""

from __future__ import annotations

import functools
import re
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Texts are handled in slices of about this many characters, which bounds a task's memory. Python workers keep what
# their largest slice took, and an executor has several of them.
SLICE_CHARS = 1 << 18
# A longer text comes in pieces where only its words matter.
PIECE_CHARS = 1 << 20
# Characters for which the numbers that hash them are kept; a block ends with the run that its last start has.
_BLOCK = SLICE_CHARS + (1 << 16)

BATCH_ROWS = 2048

SPACE, OTHER, LETTER, NUMBER = 0, 1, 2, 3

_PRIME = 0x9E3779B97F4A7C15 | 1


@functools.cache
def char_classes() -> np.ndarray:
    """The class of every code point: white space, letter, number or anything else."""
    import regex

    points = "".join(map(chr, (p for p in range(sys.maxunicode + 1) if not 0xD800 <= p < 0xE000)))
    out = np.full(sys.maxunicode + 1, OTHER, dtype=np.uint8)
    for kind, pattern in ((SPACE, r"\p{White_Space}+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for m in regex.finditer(pattern, points):
            first, last = ord(points[m.start()]), ord(points[m.end() - 1])
            out[first:last + 1] = kind
    out[0xD800:0xE000] = OTHER
    return out


@functools.cache
def upper_case() -> np.ndarray:
    """Whether each code point is an upper-case letter."""
    return np.fromiter((chr(p).isupper() for p in range(sys.maxunicode + 1)), dtype=bool, count=sys.maxunicode + 1)


@functools.cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2**64."""
    with np.errstate(over="ignore"):
        up = np.full(n, _PRIME, dtype=np.uint64)
        down = np.full(n, pow(_PRIME, -1, 1 << 64), dtype=np.uint64)
        up[0] = down[0] = 1
        return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of the splitmix generator)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def run_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``points[start:end]``; the starts must be in order."""
    out = np.zeros(len(starts), dtype=np.uint64)
    cuts = np.searchsorted(starts, np.arange(0, len(points) + SLICE_CHARS, SLICE_CHARS)).tolist()
    for first, last in zip(cuts[:-1], cuts[1:], strict=True):
        if first < last:
            low, high = starts[first], ends[first:last].max()
            out[first:last] = _block_hashes(points[low:high], starts[first:last] - low, ends[first:last] - low)
    return out


def _block_hashes(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = _powers(_BLOCK) if len(points) < _BLOCK else _powers.__wrapped__(len(points) + 1)
    sums = np.zeros(len(points) + 1, dtype=np.uint64)
    np.cumsum((points.astype(np.uint64) + np.uint64(1)) * up[:len(points)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edge = np.diff(inside.astype(np.int8), prepend=np.int8(0), append=np.int8(0))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def send_fewer_rows(spark: SparkSession) -> None:
    """From now on, let the session send Python at most ``BATCH_ROWS`` rows at a time; its default suits short rows."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, BATCH_ROWS)


def in_parts(values: pa.Array, convert: Callable[[list], pa.Array], size: int = 1024) -> pa.Array:
    """The results of ``convert`` for a batch that is taken a part at a time, which bounds a task's memory."""
    return pa.concat_arrays([convert(values[n:n + size].to_pylist()) for n in range(0, max(len(values), 1), size)])


def slices(texts: Sequence[str], chars: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts that hold about ``chars`` characters; a longer text is alone."""
    first, total = 0, 0
    for i, t in enumerate(texts):
        if total and total + len(t) > chars:
            yield first, i
            first, total = i, 0
        total += len(t) + 1
    if first < len(texts):
        yield first, len(texts)


def pieces(text: str, chars: int = PIECE_CHARS) -> Iterator[str]:
    """A text in pieces of about ``chars`` characters, cut after white space; a longer run without any stays whole."""
    at = 0
    while len(text) - at > chars:
        cut = max(text.rfind(" ", at, at + chars), text.rfind("\n", at, at + chars)) + 1
        if not cut:
            gap = re.compile(r"\s").search(text, at + chars)
            if not gap:
                break
            cut = gap.end()
        yield text[at:cut]
        at = cut
    yield text[at:]


def blocks(texts: Sequence[str], lower: bool = False, chars: int = SLICE_CHARS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """All characters of the texts in blocks of bounded size.

    Each block has the range of its texts, their code points with a line break after each text, and the
    position behind each text. A text longer than a block comes in pieces, one to a block.
    """
    for first, last in slices(texts, chars):
        for part in ([p] for p in pieces(texts[first], chars)) if last == first + 1 else [texts[first:last]]:
            if lower:
                part = [t.lower() for t in part]
            yield first, last, codes("\n".join(part)), np.cumsum([len(t) + 1 for t in part])


def words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of all texts in order, and the offset of each text's first word.

    A word is a run of letters and numbers, and none is ever cut. The offsets have one entry more than there are
    texts. A text without a word has an empty range.
    """
    hashes, counts = [np.zeros(0, dtype=np.uint64)], np.zeros(len(texts) + 1, dtype=np.int64)
    kinds = char_classes()
    for first, last, points, limits in blocks(texts, lower=True):
        starts, ends = runs(kinds[points] >= LETTER)
        hashes.append(run_hashes(points, starts, ends))
        counts[first + 1:last + 1] += np.diff(np.searchsorted(starts, limits), prepend=0)
    return np.concatenate(hashes), np.cumsum(counts)


def sums_by(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of the values in each range ``offsets[i]:offsets[i + 1]``; an empty range gives 0."""
    total = np.zeros(len(values) + 1, dtype=np.float64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]
