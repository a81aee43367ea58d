"""Text quality from a logistic regression over hashed word n-grams.

Each text becomes a sparse vector with the shares of its single words and its runs of two or three
neighbouring words, hashed into a fixed number of slots. Words are taken twice: as they are written, and
by their form (case, number, symbols, repetition of the word before), so that shouting, lists and padding
are known in words never seen before. Follow-the-regularised-leader updates fit the weights; most stay
exactly 0. A text's score is one sparse dot product.

The updates are sequential, so several learners each go through an equal part of a bounded sample of the
labelled texts, and their weights are averaged. Scoring reads every text whole. A text of over a million
characters is read in pieces, and only runs within a piece count.

A null or empty text has no n-grams and so gets the score of the intercept. Rows with a null text or label
are not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.llm.text import LETTER, SPACE, blocks, char_classes, in_parts, mix, run_hashes, send_fewer_rows, upper_case

SLOTS = 1 << 18
# The slot of the intercept; n-grams use the others.
INTERCEPT = 0
# How far runs of words as written, and of their forms, go.
LONGEST = (2, 3)


def _tokens(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word or run of symbols starts, its hash as written, and its form."""
    kinds = np.minimum(char_classes()[points], LETTER)
    edges = np.flatnonzero(np.diff(kinds, prepend=np.uint8(255), append=np.uint8(255)))
    starts, ends = edges[:-1], edges[1:]
    kept = kinds[starts] != SPACE
    starts, ends = starts[kept], ends[kept]
    written = run_hashes(points, starts, ends)
    capital = upper_case()[points]
    capitals = np.concatenate([[0], np.cumsum(capital)])
    capitals = capitals[ends] - capitals[starts]
    is_word = kinds[starts] == LETTER
    case = np.select([capitals == 0, capitals == ends - starts, (capitals == 1) & capital[starts]], [1, 2, 3], 4)
    form = np.where(is_word, case.astype(np.uint64), written)
    at = np.flatnonzero(is_word)
    form[at[1:][written[at[1:]] == written[at[:-1]]]] = 5
    return starts, written, form


def ngrams(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The slots of all n-grams, and the text that each is from, in blocks of bounded size."""
    for first, _, points, limits in blocks([t or "" for t in texts]):
        starts, *views = _tokens(points)
        of_text = np.searchsorted(limits, starts, side="right")
        for view, tokens in enumerate(views):
            run = np.full(len(tokens), view + 1, dtype=np.uint64)
            for n in range(min(LONGEST[view], len(tokens))):
                run = mix(run[:len(tokens) - n] * np.uint64(31) + tokens[n:])
                whole = of_text[n:] == of_text[:len(run)]
                slots = (run % np.uint64(SLOTS - 1)).astype(np.int64) + 1
                yield slots[whole], of_text[:len(run)][whole] + first


def _vectors(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The slots and values of each text in turn."""
    for text in texts:
        found = np.concatenate([np.zeros(0, dtype=np.int64), *(s for s, _ in ngrams([text]))])
        slots, counts = np.unique(found, return_counts=True)
        yield np.append(slots, INTERCEPT), np.append(counts / max(len(found), 1), 1 / 8)


def follow_leader(
    texts: list[str], labels: np.ndarray, passes: int = 4, rate: float = 2.0, l1: float = 1e-3, l2: float = 1e-4
) -> np.ndarray:
    """The weights after some passes of follow-the-regularised-leader updates, one text at a time."""
    leader, squares = np.zeros(SLOTS), np.zeros(SLOTS)

    def weights(at):
        z = leader[at]
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1e-2 + np.sqrt(squares[at])) / rate + l2))

    vectors = list(_vectors(texts))
    for _ in range(passes):
        for (slots, values), label in zip(vectors, labels, strict=True):
            now = weights(slots)
            error = 1 / (1 + np.exp(-np.clip(now @ values, -30, 30))) - label
            gradient = error * values
            more = squares[slots] + gradient**2
            leader[slots] += gradient - (np.sqrt(more) - np.sqrt(squares[slots])) / rate * now
            squares[slots] = more
    return weights(np.arange(SLOTS))


def fit(
    labelled: DataFrame, text: str = "text", label: str = "quality", sample_rows: int = 16_000, learners: int = 8
) -> np.ndarray:
    """Weights learned from about ``sample_rows`` rows, chosen by a hash of the text, with a label of 0 or 1."""
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where(
        F.col("text").isNotNull() & F.col("label").isin(0, 1)
    )
    share = min(1.0, sample_rows / max(rows.count(), 1))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 30))

    def learn(batches):
        texts, labels = [], []
        for batch in batches:
            texts += batch.column(0).to_pylist()
            labels += batch.column(1).to_pylist()
        if texts:
            weights = follow_leader(texts, np.array(labels))
            slots = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(weights[slots])], names=["slot", "weight"])

    learned = (
        rows.where(chosen < share * (1 << 30)).repartition(learners, chosen)
        .mapInArrow(learn, "slot long, weight double").groupBy("slot").agg(F.sum("weight").alias("weight")).toArrow()
    )
    weights = np.zeros(SLOTS)
    weights[learned["slot"].to_numpy()] = learned["weight"].to_numpy() / learners
    return weights


def probabilities(texts: list[str | None], weights: np.ndarray) -> np.ndarray:
    total, count = np.zeros(len(texts)), np.zeros(len(texts))
    for slots, of_text in ngrams(texts):
        total += np.bincount(of_text, weights[slots], minlength=len(texts))
        count += np.bincount(of_text, minlength=len(texts))
    return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + weights[INTERCEPT] / 8, -30, 30)))


def score(df: DataFrame, weights: np.ndarray, text: str = "text") -> Column:
    """A column with the probability, from 0 to 1, that each text is of good quality."""
    send_fewer_rows(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return in_parts(texts, lambda t: pa.array(probabilities(t, shared.value), type=pa.float64()))

    return scored(F.col(text))
