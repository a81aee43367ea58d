"""Toxicity scores from two smoothed word-pair models, one of toxic and one of ordinary text.

Each class has an interpolated Kneser-Ney bigram model. A pair of words that a class has rarely or
never shown backs off to how many different words the class has seen before the second word, and from
there to the same count over both classes. Words that say nothing about toxicity so get about the same
probability from both models. Toxic texts are mostly ordinary words with some toxic ones among them, so
the toxic likelihood of a word mixes both models. A text's evidence is the mean over its words of the
difference of the two log-likelihoods, so long and short texts compare.

Counting runs as Spark aggregations over all labelled texts but the few that calibrate the scores, and the model is two tables, of words and of word pairs. What a word
needs to enter is a fixed count whatever the corpus, so the tables grow with it. While they have at most
``BROADCAST_ENTRIES`` rows they are broadcast as arrays; beyond that they are written in order of their hashes,
and each task reads them a part at a time for a few million words of its texts. So no word of a text is ever
shuffled to be scored. Both ways give the same scores.

A null or empty text, or one without words, has no evidence and gets the score that the fitted curve
gives to neutral evidence. Rows with a null label or text are not learned from; repeated ones count as often
as they occur. Without any labelled text, or any word in enough of them, no text is called toxic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.llm.search import read_rows
from cratedig.llm.text import in_parts, mix, send_fewer_rows, sums_by, words
from cratedig.sources.tables import checkpoint_folder, stored, work_folder

DISCOUNT = 0.75
# The share of a toxic text's words that the toxic model is taken to account for.
TOXIC_SHARE = 0.01
# Texts whose words a task counts at a time.
_COUNTED = 512
# Counts that a task hands to Spark at a time, which bounds the buffers that both sides keep.
_HANDED_OVER = 1 << 15
# Words and pairs, of 24 and 16 bytes each, that every Python worker can hold.
BROADCAST_ENTRIES = 4_000_000
# Words of texts that are looked up at a time in a larger model, and rows of it that are read at a time.
_LOOKED_UP = 1 << 21
_READ = 1 << 20


@dataclass(frozen=True)
class CompiledModel:
    """A difference of log-likelihoods: a part per context word, per word and per known pair."""

    vocabulary: np.ndarray  # sorted word hashes
    context: np.ndarray  # log ratio of the back-off weights after each word
    word: np.ndarray  # log ratio of each word's backed-off probabilities
    pairs: np.ndarray  # sorted keys of the pairs with an entry of their own
    pair: np.ndarray  # what their own counts add to the two parts above

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """Mean difference of the log-likelihoods per word of each text; 0 where there are no words."""
        if not len(self.vocabulary):
            return np.zeros(len(texts))
        ids, offsets = word_ids(texts, self.vocabulary)
        known = ids >= 0
        score = np.where(known, self.word[ids], 0.0)
        after = _after_known(ids, offsets)
        key = _pair_keys(ids, after)
        own = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1) if len(self.pairs) else key
        score[after] += self.context[ids[after - 1]]
        if len(self.pairs):
            score[after] += np.where(self.pairs[own] == key, self.pair[own], 0.0)
        score = np.log1p(TOXIC_SHARE * np.expm1(score))
        return sums_by(score, offsets) / np.maximum(np.diff(offsets), 1)


@dataclass(frozen=True)
class ToxicityModel:
    """The same as tables, with the curve that turns evidence into a probability."""

    words: DataFrame  # (word, context, alone)
    pairs: DataFrame  # (first, second, pair), where pair stands for context and word together; in files (key, pair)
    compiled: Broadcast | None = None  # a CompiledModel, if it is small enough; the tables are in files otherwise
    slope: float = 1.0
    offset: float = 0.0


def word_ids(texts: list[str | None], vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The vocabulary index of every word, -1 for others, and the texts' offsets."""
    hashes, offsets = words([t or "" for t in texts])
    if not len(vocabulary):
        return np.full(len(hashes), -1), offsets
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at, -1), offsets


def _after_known(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions of known words that follow a known word of the same text."""
    follows = np.ones(len(ids), dtype=bool)
    follows[offsets[:-1][offsets[:-1] < len(ids)]] = False
    follows[1:] &= (ids[1:] >= 0) & (ids[:-1] >= 0)
    return np.flatnonzero(follows)


def _pair_keys(ids: np.ndarray, after: np.ndarray) -> np.ndarray:
    return (ids[after - 1].astype(np.int64) << 32) | ids[after]


def _count(labelled: DataFrame, keys: Callable[[list[str]], tuple[list[np.ndarray], np.ndarray]], names: list[str]) -> DataFrame:
    """Sum how often each class holds each key that ``keys(texts)`` finds, with the text of each key."""

    def partial(batches):
        for batch in batches:
            for n in range(0, len(batch), _COUNTED):
                part = batch.slice(n, _COUNTED)
                found, of_text = keys(part.column(0).to_pylist())
                toxic = part.column(1).to_numpy(zero_copy_only=False).astype(bool)[of_text]
                _, first, at = np.unique(_joint(found), return_index=True, return_inverse=True)
                of_toxic, of_all = np.bincount(at[toxic], minlength=len(first)), np.bincount(at, minlength=len(first))
                counts = pa.RecordBatch.from_arrays(
                    [*(pa.array(k[first].view(np.int64)) for k in found), pa.array(of_toxic), pa.array(of_all - of_toxic)],
                    names=[*names, "toxic", "plain"],
                )
                for start in range(0, len(counts), _HANDED_OVER):
                    yield counts.slice(start, _HANDED_OVER)

    return (
        labelled.mapInArrow(partial, ", ".join(f"{n} long" for n in [*names, "toxic", "plain"]))
        .groupBy(names).agg(F.sum("toxic").alias("toxic"), F.sum("plain").alias("plain"))
    )


def _joint(keys: list[np.ndarray]) -> np.ndarray:
    """One hash for each row of the keys."""
    out = keys[0]
    for k in keys[1:]:
        out = mix(mix(out) + k)
    return out


def _words_once(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """The different words of each text, and their texts."""
    hashes, offsets = words(texts)
    of_text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    once = np.unique(_joint([hashes, of_text.astype(np.uint64)]), return_index=True)[1]
    return [hashes[once]], of_text[once]


def _neighbours(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """All pairs of neighbouring words, and their texts."""
    hashes, offsets = words(texts)
    of_text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    after = np.flatnonzero(of_text[1:] == of_text[:-1]) + 1
    return [hashes[after - 1], hashes[after]], of_text[after]


def _columns(df: DataFrame) -> list[np.ndarray]:
    table = df.toArrow()
    return [c.to_numpy() for c in table.columns]


def fit(
    labelled: DataFrame,
    text: str = "text",
    label: str = "toxic",
    min_count: int = 5,
    calibration_rows: int = 20_000,
) -> ToxicityModel:
    """Learn from every row with a text and a label of 0 or 1.

    About ``calibration_rows`` rows, but at most a quarter, dealt by a hash of the text, fit the two numbers
    that turn evidence into a probability. All others feed the counts. A word gets an
    entry if ``min_count`` texts have it, a pair if it occurs ``min_count`` times.
    """
    checkpoint_folder(labelled.sparkSession)
    send_fewer_rows(labelled.sparkSession)
    rows = labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label")).where(
        F.col("text").isNotNull() & F.col("label").isin(0, 1)
    )
    share = min(0.25, calibration_rows / max(rows.count(), 1))
    held = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < (1 << 20) * share
    model = _learn(rows.where(~held), min_count)
    sample = rows.where(held)
    return replace(model, **_calibrate(*_columns(_with_evidence(sample, model, "text", "evidence").select("evidence", "label"))))


def _learn(rows: DataFrame, min_count: int) -> ToxicityModel:
    often = F.col("toxic") + F.col("plain") >= min_count
    known = _count(rows, _words_once, ["word"]).where(often).select("word").checkpoint()
    if known.count() > BROADCAST_ENTRIES:
        pairs = _count(rows, _neighbours, ["first", "second"])
        for side in ("first", "second"):
            pairs = pairs.join(known.select(F.col("word").alias(side)), side, "left_semi")
        with stored(pairs, "pair-counts") as counted:
            table, frequent = _weights(known, counted, often)
    else:
        # Small numbers in place of the words' hashes take less room in shuffles.
        vocabulary = rows.sparkSession.sparkContext.broadcast(np.sort(_columns(known)[0].view(np.uint64)))

        def numbered(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
            ids, offsets = word_ids(texts, vocabulary.value)
            after = _after_known(ids, offsets)
            return [ids[after - 1].astype(np.uint64), ids[after].astype(np.uint64)], np.searchsorted(offsets, after, side="right") - 1

        @F.arrow_udf("long")
        def word(ids: pa.Array) -> pa.Array:
            return pa.array(vocabulary.value[ids.to_numpy(zero_copy_only=False)].view(np.int64))

        with stored(_count(rows, numbered, ["first", "second"]), "pair-counts") as counted:
            numbers = rows.sparkSession.range(len(vocabulary.value)).toDF("word")
            table, frequent = _weights(numbers, counted, often)
        table = table.withColumn("word", word("word")).checkpoint()
        frequent = frequent.select(word("first").alias("first"), word("second").alias("second"), "pair").checkpoint()
    if table.count() + frequent.count() <= BROADCAST_ENTRIES:
        return ToxicityModel(table, frequent, rows.sparkSession.sparkContext.broadcast(_compile(table, frequent)))

    @F.arrow_udf("long")
    def key(first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.array(_joint([c.to_numpy(zero_copy_only=False).view(np.uint64) for c in (first, second)]).view(np.int64))

    return ToxicityModel(_in_files(table, "word"), _in_files(frequent.select(key("first", "second").alias("key"), "pair"), "key"))


def _weights(known: DataFrame, pairs: DataFrame, often: Column) -> tuple[DataFrame, DataFrame]:
    """The model's tables of words and of pairs, from the counts of all pairs of known words."""

    def seen(suffix: str) -> list[Column]:
        return [F.count_if(F.col(c) > 0).alias(f"{c}_{suffix}") for c in ("toxic", "plain")]

    before = pairs.groupBy(F.col("second").alias("word")).agg(F.count("first").alias("types"), *seen("before"))
    after = pairs.groupBy(F.col("first").alias("word")).agg(F.sum("toxic").alias("toxic"), F.sum("plain").alias("plain"), *seen("after"))
    counts = known.join(before, "word", "left").join(after, "word", "left").na.fill(0).checkpoint()
    total = counts.agg(
        F.count("word").alias("size"), *(F.sum(c).alias(c) for c in ("types", "toxic_before", "plain_before")),
        *(F.count_if(F.col(f"{c}_before") > 0).alias(f"{c}_words") for c in ("toxic", "plain")),
    ).na.fill(0).first()
    shared = (F.col("types") + 0.5) / max(total.types + 0.5 * total.size, 1)

    def single(c: str) -> Column:
        own = F.greatest(F.col(f"{c}_before") - DISCOUNT, F.lit(0.0))
        return (own + DISCOUNT * max(total[f"{c}_words"], 1) * shared) / max(total[f"{c}_before"], 1)

    def weight(c: str) -> Column:
        return F.when(F.col(c) > 0, DISCOUNT * F.col(f"{c}_after") / F.col(c)).otherwise(1.0)

    parts = counts.select(
        "word", *(F.greatest(c, F.lit(1)).alias(f"{c}_all") for c in ("toxic", "plain")),
        *(f(c).alias(f"{c}_{f.__name__}") for c in ("toxic", "plain") for f in (single, weight)),
    ).checkpoint()
    table = parts.select(
        "word", F.log(F.col("toxic_weight") / F.col("plain_weight")).alias("context"),
        F.log(F.col("toxic_single") / F.col("plain_single")).alias("alone"),
    ).checkpoint()
    own = [
        F.log(F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.col(f"{c}_all") + F.col(f"{c}_weight") * F.col(f"{c}_single"))
        for c in ("toxic", "plain")
    ]
    frequent = pairs.where(often).join(
        parts.select(F.col("word").alias("first"), "toxic_all", "plain_all", "toxic_weight", "plain_weight"), "first"
    ).join(parts.select(F.col("word").alias("second"), "toxic_single", "plain_single"), "second").select(
        "first", "second", (own[0] - own[1]).alias("pair")
    ).checkpoint()
    return table, frequent


def _compile(table: DataFrame, pairs: DataFrame) -> CompiledModel:
    word, context, alone = _columns(table)
    order = np.argsort(word.view(np.uint64))
    vocabulary, context, alone = word.view(np.uint64)[order], context[order], alone[order]
    first, second, pair = _columns(pairs)
    v, w = (np.searchsorted(vocabulary, side.view(np.uint64)) for side in (first, second))
    key, own = (v << 32) | w, pair - context[v] - alone[w]
    order = np.argsort(key)
    return CompiledModel(vocabulary, context, alone, key[order], own[order])


def _calibrate(evidence: np.ndarray, label: np.ndarray) -> dict[str, float]:
    """Slope and offset of a logistic curve, by Newton's method with a weak pull to a curve that calls nothing toxic."""
    x, start = np.stack([evidence, np.ones(len(evidence))], axis=1), np.array([0.0, -1.0])
    beta = start.copy()
    scale = max(float(np.std(evidence)), 1e-6) if len(evidence) else 1.0
    x[:, 0] /= scale
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (label - p) - 0.01 * (beta - start))
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return {"slope": float(beta[0]) / scale, "offset": float(beta[1])}


def _with_evidence(df: DataFrame, model: ToxicityModel, text: str, name: str) -> DataFrame:
    """The rows with the evidence of their texts."""
    if model.compiled is None:
        return _with_looked_up_evidence(df, model, text, name)
    compiled = model.compiled

    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        return in_parts(texts, lambda t: pa.array(compiled.value.evidence(t), type=pa.float64()))

    return df.withColumn(name, evidence(text))


def _with_looked_up_evidence(df: DataFrame, model: ToxicityModel, text: str, name: str) -> DataFrame:
    """The same with a model that is read from its files, a part at a time, for many texts at once."""
    word_files, pair_files = model.words.inputFiles(), model.pairs.inputFiles()

    def weighed(parts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        hashes = np.concatenate([h for h, _ in parts])
        sizes = np.concatenate([np.diff(offsets) for _, offsets in parts])
        offsets = np.append(0, np.cumsum(sizes))
        known, context, score = np.zeros(len(hashes), dtype=bool), np.zeros(len(hashes)), np.zeros(len(hashes))
        for at, (context[at], score[at]) in _found(word_files, hashes):
            known[at] = True
        after = _after_known(np.where(known, 0, -1), offsets)
        score[after] += context[after - 1]
        del known, context
        for at, (own,) in _found(pair_files, _joint([hashes[after - 1], hashes[after]])):
            score[after[at]] = own
        return sums_by(np.log1p(TOXIC_SHARE * np.expm1(score)), offsets) / np.maximum(sizes, 1)

    @F.arrow_udf("double")
    def evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        waiting, lengths, size = [], [], 0

        def done() -> Iterator[pa.Array]:
            means = weighed(waiting)
            for first, last in pairwise(np.cumsum([0, *lengths])):
                yield pa.array(means[first:last])

        for batch in batches:
            lengths.append(len(batch))
            for n in range(0, max(len(batch), 1), _COUNTED):
                waiting.append(words([t or "" for t in batch[n:n + _COUNTED].to_pylist()]))
                size += len(waiting[-1][0])
            if size >= _LOOKED_UP:
                yield from done()
                waiting, lengths, size = [], [], 0
        if lengths:
            yield from done()

    return df.withColumn(name, evidence(text))


def _found(files: list[str], keys: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """The places of the keys that a table's files hold in their first column, and the other columns' values for them."""
    keys = keys.view(np.int64)
    order = np.argsort(keys)
    ordered = keys[order]
    for batch in read_rows(files, _READ):
        own = batch.column(0).to_numpy()
        first, last = np.searchsorted(ordered, own[0]), np.searchsorted(ordered, own[-1], side="right")
        at = np.searchsorted(own, ordered[first:last])
        same = own[at] == ordered[first:last]
        if same.any():
            yield order[first:last][same], [c.to_numpy()[at[same]] for c in batch.columns[1:]]


def _in_files(df: DataFrame, key: str) -> DataFrame:
    """A table of the model, written in order of its hashes."""
    spark, path = df.sparkSession, work_folder(df.sparkSession, "toxicity-model")
    df.repartitionByRange(key).sortWithinPartitions(key).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_score(df: DataFrame, model: ToxicityModel, text: str = "text", name: str = "toxicity") -> DataFrame:
    """The rows with the probability, from 0 to 1, that each text is toxic."""
    send_fewer_rows(df.sparkSession)
    scored = _with_evidence(df, model, text, name)
    curve = F.greatest(F.least(model.slope * F.col(name) + model.offset, F.lit(30.0)), F.lit(-30.0))
    return scored.withColumn(name, 1 / (1 + F.exp(-curve)))
