"""Removal of passages that occur again elsewhere, found as runs of neighbouring parts of a text.

A text is cut into parts. From each part on, the parts that together have at least twenty words make a run,
and all runs meet in one aggregation. The first place of a run, by document id and position, keeps it.
Everywhere else the parts that it covers are removed.

A part may start anywhere, best where a sentence or line does, else after a pause mark or where a capitalised word
follows one in lower case, as it does where a passage was pasted in mid-sentence. Of any ten neighbouring words
of a text, the one that ranks first starts a part: of such words the best, and the one with the least hash
among equals. So parts are short whether marks are dense, rare or missing, and as ranks depend on nearby words
alone, a passage is cut alike wherever it stands. Any passage of fifty words has a whole run inside.
Fewer than twenty words are common phrases and notices, and may repeat.

A null or empty text, a text of fewer than twenty words and a text with a null id stay as they are. Rows
that repeat both id and text count as one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.llm.text import SPACE, char_classes, codes, in_parts, mix, run_hashes, runs, send_fewer_rows, slices, upper_case
from cratedig.sources.tables import checkpoint_folder

LEAST_RUN_WORDS = 20
# Neighbouring words of which at least one starts a part. A passage of 3 * WINDOW + LEAST_RUN_WORDS words has a run inside.
WINDOW = 10
_SENTENCE_ENDS = np.array([ord(c) for c in ".!?…。！？"], dtype=np.uint32)
_PAUSES = np.array([ord(c) for c in ",;:"], dtype=np.uint32)


def _first_ranked(rank: np.ndarray, of_text: np.ndarray) -> np.ndarray:
    """Whether each word has the least rank of some ``WINDOW`` neighbouring words of its text."""
    out, count = np.zeros(len(rank), dtype=bool), max(len(rank) - WINDOW + 1, 0)
    least, place = rank[:count].copy(), np.arange(count)
    for n in range(1, WINDOW):
        lower = np.flatnonzero(rank[n:n + count] < least)
        least[lower], place[lower] = rank[lower + n], lower + n
    out[place[of_text[:count] == of_text[WINDOW - 1:][:count]]] = True
    return out


def parts_and_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The first character of each part of all texts, the number of parts and the hash of the run that starts there, and the texts' offsets.

    Where fewer words are left than a run needs, the number of parts is 0.
    """
    places, sizes, hashes, counts = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)], [0]
    for first, last in slices(texts):
        points = codes("\n".join(texts[first:last]))
        limits = np.cumsum([len(t) + 1 for t in texts[first:last]])
        starts, ends = runs(char_classes()[points] != SPACE)
        of_text = np.searchsorted(limits, starts, side="right")
        begins = np.diff(of_text, prepend=-1) > 0
        lines = np.cumsum(points == 10)
        capital = upper_case()[points[starts]]
        sentence, marked, before = begins.copy(), begins.copy(), points[ends[:-1] - 1]
        sentence[1:] |= np.isin(before, _SENTENCE_ENDS) | (lines[starts[1:]] > lines[ends[:-1] - 1])
        marked[1:] |= sentence[1:] | np.isin(before, _PAUSES) | (capital[1:] & ~capital[:-1])
        tokens = run_hashes(points, starts, ends)
        before = np.where(begins, np.uint64(0), np.roll(tokens, 1))
        order = (~sentence).astype(np.uint64) + (~marked).astype(np.uint64)
        rank = (mix(before * np.uint64(31) + tokens) >> np.uint64(2)) | order << np.uint64(62)
        at = np.flatnonzero(begins | _first_ranked(rank, of_text))
        limit = np.append(at, len(starts))
        behind = np.searchsorted(limit, at + LEAST_RUN_WORDS)
        full = np.flatnonzero(at + LEAST_RUN_WORDS <= np.searchsorted(starts, limits)[of_text[at]])
        size, found = np.zeros(len(at), dtype=np.int64), np.zeros(len(at), dtype=np.uint64)
        size[full] = behind[full] - full
        found[full] = run_hashes(tokens, at[full], limit[behind[full]])
        sizes.append(size)
        hashes.append(found)
        places.append(starts[at] - np.append(0, limits)[of_text[at]])
        counts += np.bincount(of_text[at], minlength=last - first).tolist()
    return np.concatenate(places), np.concatenate(sizes), np.concatenate(hashes), np.cumsum(counts)


def _without(text: str, starts: np.ndarray, sizes: np.ndarray, repeated: list[int]) -> str:
    """The text without the runs that start at the given parts."""
    edges = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + sizes[repeated], -1)
    ends = np.append(starts[1:], len(text))
    first, last = runs(np.cumsum(edges)[:-1] == 0)
    return "".join(text[starts[a]:ends[b - 1]] for a, b in zip(first, last, strict=True)).rstrip()


def remove_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with later occurrences of repeated passages cut from their texts.

    All columns and rows stay; a text of which nothing is left becomes empty.
    """
    checkpoint_folder(docs.sparkSession)
    send_fewer_rows(docs.sparkSession)

    @F.arrow_udf("array<struct<at: int, run: long>>")
    def hashed(values: pa.Array) -> pa.Array:
        def convert(part: list[str | None]) -> pa.Array:
            _, sizes, found, offsets = parts_and_runs([t or "" for t in part])
            full = np.flatnonzero(sizes)
            limits = np.searchsorted(full, offsets)
            at, found = full - np.repeat(offsets[:-1], np.diff(limits)), found[full]
            places = pa.StructArray.from_arrays([pa.array(at.astype(np.int32)), pa.array(found.view(np.int64))], names=["at", "run"])
            return pa.ListArray.from_arrays(pa.array(limits, type=pa.int32()), places)

        return in_parts(values, convert)

    @F.arrow_udf("string")
    def cut(values: pa.Array, repeated: pa.Array) -> pa.Array:
        out, gone = values.to_pylist(), repeated.to_pylist()
        touched = [k for k, g in enumerate(gone) if g and out[k]]
        for part in range(0, len(touched), 512):
            chosen = touched[part:part + 512]
            places, sizes, _, offsets = parts_and_runs([out[k] for k in chosen])
            for n, k in enumerate(chosen):
                own = slice(offsets[n], offsets[n + 1])
                out[k] = _without(out[k], places[own], sizes[own], gone[k])
        return pa.array(out, type=pa.string())

    # (read twice: hashing again costs less than storing all places)
    places = docs.where(F.col(id).isNotNull()).select(F.col(id).alias("id"), F.inline(hashed(text)))
    place = F.struct("id", "at")
    repeated = places.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last")).where(
        "first != last"
    ).select("run", "first").checkpoint()
    later = places.join(repeated, "run").where(place != F.col("first"))
    by_document = later.groupBy("id").agg(F.collect_set("at").alias("repeated")).select(
        F.struct("id", "repeated").alias("_repeated")
    )
    joined = docs.join(by_document, docs[id] == F.col("_repeated.id"), "left")
    return joined.select(*[
        cut(docs[c], F.col("_repeated.repeated")).alias(c) if c == text else docs[c] for c in docs.columns
    ])
