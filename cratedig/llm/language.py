"""The language of each word of a text, and so of the text, from a linear-chain conditional random field.

Texts may switch language, so every word gets a label. A word speaks through its first and last letters,
its letter pairs and triples, and itself as an entry of the lexicon, all hashed into a fixed number of
slots. Learned transitions say how likely the next word is in the same language. Forward and backward
passes give each word's probabilities in the light of the whole text; a text's language is the one with the
largest mean over its words, and that mean is its score.

The chain is trained on a bounded sample of labelled texts, cut into short chains. Several learners take an
equal part each, and their weights are averaged. Scoring reads whole texts.

A null text, or one without a letter, is ``und`` with score 0, and so is every text if none was labelled. Of
languages with equal means the first in order is taken. Repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.llm.byte_pairs import gather
from cratedig.llm.text import LETTER, blocks, char_classes, mix, run_hashes, runs, send_fewer_rows

SLOTS = 1 << 16
UNKNOWN = "und"
# Words of a chain in training.
CHAIN = 32
# Texts that are labelled side by side.
_TOGETHER = 1024


@dataclass(frozen=True)
class Chain:
    """Weights of a trained chain: per slot and language, and from each language to the next word's."""

    languages: list[str]
    emission: np.ndarray
    transition: np.ndarray


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The different words' slots with the word that each is of, then every word in order and the texts' offsets."""
    hashes, distinct, sizes = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.uint32)], [np.zeros(0, dtype=np.int64)]
    counts = np.zeros(len(texts) + 1, dtype=np.int64)
    for first, last, points, limits in blocks([t or "" for t in texts], lower=True):
        starts, ends = runs(char_classes()[points] == LETTER)
        own = run_hashes(points, starts, ends)
        at = np.unique(own, return_index=True)[1]
        hashes.append(own)
        sizes.append(ends[at] - starts[at])
        distinct.append(points[gather(starts[at], sizes[-1])])
        counts[first + 1:last + 1] += np.diff(np.searchsorted(starts, limits), prepend=0)
    points, size = np.concatenate(distinct), np.concatenate(sizes)
    starts = np.cumsum(size) - size
    known, at = np.unique(run_hashes(points, starts, starts + size), return_index=True)
    points, size = points[gather(starts[at], size[at])], size[at]
    ends, word = np.cumsum(size), np.arange(len(at))
    starts = ends - size
    slots, of_word = [(known % np.uint64(SLOTS)).astype(np.int64)], [word]

    def add(kind: int, begin: np.ndarray, end: np.ndarray, owner: np.ndarray) -> None:
        slots.append((mix(run_hashes(points, begin, end) + np.uint64(kind)) % np.uint64(SLOTS)).astype(np.int64))
        of_word.append(owner)

    for n in (1, 2, 3):
        add(n, starts, np.minimum(starts + n, ends), word)
        add(n + 3, np.maximum(ends - n, starts), ends, word)
    for n in (2, 3):
        many = np.maximum(ends - starts - n + 1, 0)
        begin = gather(starts, many)
        add(n + 6, begin, begin + n, np.repeat(word, many))
    return np.concatenate(slots), np.concatenate(of_word), np.searchsorted(known, np.concatenate(hashes)), np.cumsum(counts)


def _steps(offsets: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """For each place in turn, the position of the word there in all chains that are long enough, longest first."""
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    starts, long = offsets[:-1][order], np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)))
    for n, on in enumerate(long.tolist()):
        yield starts[:on] + n, on


def word_probabilities(emission: np.ndarray, transition: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability of each language, and the expected number of each transition."""
    own = np.exp(emission - emission.max(axis=1, keepdims=True, initial=-np.inf))
    step = np.exp(transition)
    forward, places = np.empty_like(own), list(_steps(offsets))
    before = None
    for at, on in places:
        now = own[at] if before is None else (before[:on] @ step) * own[at]
        now /= now.sum(axis=1, keepdims=True)
        forward[at] = before = now
    expected, out = np.zeros_like(step), np.empty_like(own)
    behind = np.zeros((0, own.shape[1]))
    for n in range(len(places) - 1, -1, -1):
        at, on = places[n]
        back = np.ones((on, own.shape[1]))
        if len(behind):
            ahead = places[n + 1][0]
            next_ = behind * own[ahead]
            back[:len(ahead)] = next_ @ step.T
            both = forward[at[:len(ahead)]]
            total = (both * back[:len(ahead)]).sum(axis=1, keepdims=True)
            expected += (both / total).T @ next_ * step
            back /= back.sum(axis=1, keepdims=True)
        both = forward[at] * back
        out[at] = both / both.sum(axis=1, keepdims=True)
        behind = back
    return out, expected


def _emission(weights: np.ndarray, slots: np.ndarray, of_word: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(of_word, weights[slots, k], minlength=size) for k in range(weights.shape[1])], axis=1)


def train(texts: list[str], labels: np.ndarray, languages: int, passes: int = 30, rate: float = 0.3) -> np.ndarray:
    """Weights of the slots, then of the transitions, that make the labels likely; adaptive gradient steps."""
    slots, of_word, word, offsets = features(texts)
    size = of_word.max(initial=-1) + 1
    label = np.repeat(labels, np.diff(offsets))
    limits = np.unique(np.concatenate([offsets, gather(offsets[:-1], np.diff(offsets))[::CHAIN]]))
    weights = np.zeros((SLOTS + languages, languages))
    squares = np.full_like(weights, 1e-6)
    seen = np.zeros((len(word), languages))
    seen[np.arange(len(word)), label] = 1
    inner = np.ones(len(word), dtype=bool)
    inner[limits[:-1]] = False
    at = np.flatnonzero(inner)
    moves = np.bincount(label[at - 1] * languages + label[at], minlength=languages**2).reshape(languages, languages)
    for _ in range(passes if len(word) else 0):
        emission = _emission(weights, slots, of_word, size)[word]
        found, expected = word_probabilities(emission, weights[SLOTS:], limits)
        off = seen - found
        gradient = np.empty_like(weights)
        for k in range(languages):
            gradient[:SLOTS, k] = np.bincount(slots, np.bincount(word, off[:, k], minlength=size)[of_word], minlength=SLOTS)
        gradient[SLOTS:] = moves - expected
        gradient = gradient / len(word) - 1e-6 * weights
        squares += gradient**2
        weights += rate * gradient / np.sqrt(squares)
    return weights


def fit(labelled: DataFrame, text: str = "text", label: str = "lang", sample_rows: int = 4_000, learners: int = 8) -> Chain:
    """Learn from about ``sample_rows`` rows, chosen by a hash of the text, that have a text and a label."""
    rows = labelled.select(F.col(text).alias("text"), F.col(label).alias("label")).where("text is not null and label is not null")
    counts = {r[0]: r[1] for r in rows.groupBy("label").count().collect()}
    languages = sorted(counts)
    number, size = {x: n for n, x in enumerate(languages)}, len(languages)
    share = min(1.0, sample_rows / max(sum(counts.values()), 1))
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 30))

    def learn(batches):
        texts, labels = [], []
        for batch in batches:
            texts += batch.column(0).to_pylist()
            labels += [number[x] for x in batch.column(1).to_pylist()]
        if texts:
            weights = train(texts, np.array(labels), size).reshape(-1)
            at = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], names=["at", "weight"])

    learned = (
        rows.where(chosen < share * (1 << 30)).repartition(learners, chosen)
        .mapInArrow(learn, "at long, weight double").groupBy("at").agg(F.sum("weight").alias("weight")).toArrow()
    )
    weights = np.zeros((SLOTS + size) * size)
    weights[learned["at"].to_numpy()] = learned["weight"].to_numpy() / learners
    weights = weights.reshape(SLOTS + size, size)
    return Chain(languages, weights[:SLOTS], weights[SLOTS:])


def text_languages(texts: list[str | None], chain: Chain) -> tuple[np.ndarray, np.ndarray]:
    """The number of each text's language, -1 where it has no letter, and its mean probability."""
    slots, of_word, word, offsets = features(texts)
    best, score = np.full(len(texts), -1), np.zeros(len(texts))
    if len(word) and chain.languages:
        emission = _emission(chain.emission, slots, of_word, of_word.max() + 1)
        found, _ = word_probabilities(emission[word], chain.transition, offsets)
        sums = np.concatenate([np.zeros((1, found.shape[1])), np.cumsum(found, axis=0)])[offsets]
        sizes = np.diff(offsets)
        means = np.diff(sums, axis=0) / np.maximum(sizes, 1)[:, None]
        best = np.where(sizes > 0, means.argmax(axis=1), -1)
        score = np.where(sizes > 0, np.clip(means.max(axis=1), 0, 1), 0.0)
    return best, score


def predict(df: DataFrame, chain: Chain, text: str = "text") -> Column:
    """A column with each text's language and score, as a struct ``(lang_pred, score)``."""
    send_fewer_rows(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(chain)

    @F.arrow_udf("lang_pred string, score double")
    def predicted(values: pa.Array) -> pa.Array:
        names, best, score = np.array([*shared.value.languages, UNKNOWN], dtype=object), [], []
        for n in range(0, len(values), _TOGETHER):
            found = text_languages(values[n:n + _TOGETHER].to_pylist(), shared.value)
            best += names[found[0]].tolist()
            score += found[1].tolist()
        return pa.StructArray.from_arrays([pa.array(best, type=pa.string()), pa.array(score, type=pa.float64())], names=["lang_pred", "score"])

    return predicted(F.col(text))
