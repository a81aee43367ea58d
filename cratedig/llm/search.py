"""Exact BM25 search: an inverted index in shards, searched with block-max WAND pruning and merged.

The index deals documents to shards. A shard holds a postings list per term, in blocks of neighbouring
documents. Each list knows the highest weight that its term reaches, and so does each of its blocks. Term
statistics come from all documents, so scores don't depend on the sharding, and the best of the shards' best
are the best of all.

A query comes with a threshold that its k-th best score reaches for certain: what it is among a sixteenth of
the documents, which are searched before with a threshold from a sixteenth of them, and so on from a few
thousand documents. So each search finds about as many rows for a query, however many shards there are. The lists of frequent words, whose highest weights together stay well below the threshold,
lift no document over it, so each document that can matter, each pivot, is in one of the other lists. Only
these are gone through, for all documents of the shard at once. What a document has from them, with the
block maxima of the lists passed over, bounds its score. Documents whose bound reaches the threshold are
scored exactly from their own terms.

Null or empty texts and texts without words are in no postings list and find nothing. Rows with a null id are
left out. Equal scores go by the lesser id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cratedig.llm.byte_pairs import gather
from cratedig.llm.text import send_fewer_rows, words
from cratedig.sources.tables import checkpoint_folder, stored

K1, B = 1.2, 0.75
# Postings of a shard, at which it takes no more documents, and documents of a block of its lists.
SHARD_POSTINGS = 3_000_000
BLOCK_DOCS = 64
# The part of the threshold that the lists passed over may reach together.
PASSED_OVER = 0.2
# At most about so many documents give the first thresholds; from then on, each search takes in so many times more.
FIRST_DOCS = 4096
STEP = 16
# Sums of the same weights in another order differ by less.
_SLACK = 1e-6
# Scores that are equal to so many decimal places are ties.
_DIGITS = 9
# Terms of documents that are looked up at a time.
_LOOKED_UP = 1 << 20
# Documents whose terms a task counts at a time.
_COUNTED = 1024
# Queries that a task keeps at a time.
QUERY_BATCH = 256


def term_counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The terms of each text in order of their hash, how often each occurs, the texts' offsets and lengths."""
    hashes, offsets = words([t or "" for t in texts])
    of_text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    order = np.lexsort((hashes, of_text))
    hashes, of_text = hashes[order], of_text[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (of_text[1:] != of_text[:-1]))[:len(hashes)]
    at = np.flatnonzero(new)
    return hashes[at], np.diff(np.append(at, len(hashes))), np.searchsorted(of_text[at], np.arange(len(texts) + 1)), np.diff(offsets)


def _ranges(values: np.ndarray, limits: list[tuple[int, int]]) -> np.ndarray:
    """The values in all the given ranges, one range after another."""
    return np.concatenate([values[:0], *(values[first:last] for first, last in limits)])


class Shard:
    """The postings lists of some documents, with the highest weight of each term in each block, and the documents' own terms."""

    def __init__(self, ids: np.ndarray, terms: np.ndarray, weights: np.ndarray, limits: np.ndarray):
        self.ids, self.own_weights = ids, weights
        self.blocks = -(-len(ids) // BLOCK_DOCS)
        self.terms, own = np.unique(terms, return_inverse=True)
        owner = np.repeat(np.arange(len(ids)), np.diff(limits))
        # Documents list their terms in order, so these keys are sorted.
        self.own_terms = owner * len(self.terms) + own
        order = np.argsort(own, kind="stable")
        own, self.owner, self.weights = own[order], owner[order], weights[order]
        self.starts = np.searchsorted(own, np.arange(len(self.terms) + 1))
        # Blocks are numbered through all lists; ``block_of`` is the range of documents that each covers.
        key = own * self.blocks + self.owner // BLOCK_DOCS
        first = np.flatnonzero(np.diff(key, prepend=-1))
        self.block_of = key[first] % self.blocks
        self.block_most = np.maximum.reduceat(self.weights, first)
        self.first_block = np.searchsorted(first, self.starts)
        self.most = np.maximum.reduceat(self.block_most, self.first_block[:-1])

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, least: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents that reach ``least``, by their sums of term weights."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        known = self.terms[at] == terms
        at, weights = at[known], weights[known]
        bound, size = weights * self.most[at], self.starts[at + 1] - self.starts[at]
        order = np.argsort(bound / size)
        passed = np.searchsorted(np.cumsum(bound[order]), PASSED_OVER * least)
        rest, pivots = order[:passed], order[passed:]
        lists = list(zip(self.starts[at[pivots]].tolist(), self.starts[at[pivots] + 1].tolist(), strict=True))
        score = np.bincount(
            _ranges(self.owner, lists), _ranges(self.weights, lists) * np.repeat(weights[pivots], size[pivots]), minlength=len(self.ids)
        )
        if len(score) >= k:
            least = max(least, np.partition(score, -k)[-k])
        count = self.first_block[at[rest] + 1] - self.first_block[at[rest]]
        block = gather(self.first_block[at[rest]], count)
        more = np.bincount(self.block_of[block], self.block_most[block] * np.repeat(weights[rest], count), minlength=self.blocks)
        score += np.repeat(more, BLOCK_DOCS)[:len(score)]
        found = np.flatnonzero((score > 0) & (score >= least - _SLACK))
        exact = self._exact(found, at, weights)
        best = np.lexsort((self.ids[found], -exact.round(_DIGITS)))[:k]
        best = best[(exact[best] > 0) & (exact[best] >= least - _SLACK)]
        return self.ids[found[best]], exact[best]

    def _exact(self, docs: np.ndarray, at: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The scores of some documents, added up in the order of the query's terms, so that equal texts have equal scores."""
        out = np.zeros(len(docs))
        step = max(_LOOKED_UP // max(len(at), 1), 1)
        for n in range(0, len(docs), step):
            some = docs[n:n + step]
            keys = (some[:, None] * len(self.terms) + at).ravel()
            own = np.minimum(np.searchsorted(self.own_terms, keys), len(self.own_terms) - 1)
            value = np.where(self.own_terms[own] == keys, self.own_weights[own], 0.0) * np.tile(weights, len(some))
            out[n:n + step] = np.bincount(np.repeat(np.arange(len(some)), len(at)), value, minlength=len(some))
        return out


def search(
    docs: DataFrame, queries: DataFrame, k: int = 10, id: str = "doc_id", text: str = "text",
    query_id: str = "query_id", query_text: str = "text",
) -> DataFrame:
    """The ``k`` best documents of each query, as ``(query_id, rank, id, score)``; all words of a query count."""
    spark = docs.sparkSession
    checkpoint_folder(spark)
    send_fewer_rows(spark)
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).where("id is not null")

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, _, _, sizes = term_counts(batch.column(0).to_pylist())
            found, count = np.unique(terms, return_counts=True)
            # (key 0 holds the number of documents with words, and of their words)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(found.view(np.int64), 0)), pa.array(np.append(count, np.count_nonzero(sizes))),
                 pa.array(np.append(np.zeros(len(found), dtype=np.int64), sizes.sum()))], names=["term", "docs", "words"])

    asked = queries.select(F.col(query_id).alias("query"), F.col(query_text).alias("text")).where("query is not null and text is not null")

    @F.arrow_udf("array<struct<term: long, times: int>>")
    def terms_of(values: pa.Array) -> pa.Array:
        terms, times, limits, _ = term_counts(values.to_pylist())
        pairs = pa.StructArray.from_arrays([pa.array(terms.view(np.int64)), pa.array(times.astype(np.int32))], names=["term", "times"])
        return pa.ListArray.from_arrays(pa.array(limits, type=pa.int32()), pairs)

    statistics = texts.select("text").mapInArrow(seen, "term long, docs long, words long").groupBy("term").agg(
        F.sum("docs").alias("docs"), F.sum("words").alias("words")).checkpoint()
    size, total = statistics.where("term = 0").select("docs", "words").first() or (0, 0)
    rarity = F.log(1 + (size - F.col("docs") + 0.5) / (F.col("docs") + 0.5))
    weighted = asked.select("query", F.inline(terms_of("text"))).join(statistics.where("term != 0"), "term").groupBy("query").agg(
        F.array_sort(F.collect_list(F.struct("term", (F.col("times") * rarity).alias("weight")))).alias("terms")
    ).checkpoint()
    mean = total / max(size, 1)

    def best(rows: DataFrame, asked: DataFrame) -> DataFrame:
        order = Window.partitionBy("query").orderBy(F.desc(F.round("score", _DIGITS)), "id")
        found = rows.mapInArrow(_finder(asked.inputFiles(), mean, k), "query long, id long, score double")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def part(share: float) -> DataFrame:
        return texts.where(F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < (1 << 40) * share)

    shares = [1.0]
    while size * shares[-1] > FIRST_DOCS:
        shares.append(shares[-1] / STEP)
    with stored(part(shares[-1]).repartition(1), "first-searched") as first:
        least = weighted.mapInArrow(_thresholds(first.inputFiles(), mean, k), "query long, least double").checkpoint()
    for share in reversed(shares[:-1] or shares):
        with stored(weighted.join(least, "query"), "queries") as asked:
            found = best(part(share), asked).checkpoint()
        least = weighted.select("query").join(
            found.where(F.col("rank") == k).select("query", F.col("score").alias("least")), "query", "left"
        ).na.fill(0.0, "least")
    return found.select(F.col("query").alias(query_id), "rank", F.col("id").alias(id), "score")


def read_rows(paths: list[str], rows: int) -> Iterator[pa.RecordBatch]:
    """The rows of some Parquet files that this run wrote to the shared folder."""
    for path in paths:
        files, name = FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
        with files.open_input_file(name) as file:
            yield from ParquetFile(file).iter_batches(rows)


def _thresholds(docs: list[str], mean: float, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The k-th best score of each query among the few documents in the given files, 0 if fewer match."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = None
        for asked in batches:
            shards = shards or list(_shards(read_rows(docs, _COUNTED), mean))
            least = np.zeros(len(asked))
            for shard in shards:
                scores = [found[-1] if len(found) == k else 0.0 for _, found in _searched(shard, asked, k)]
                least = np.maximum(least, scores)
            yield pa.RecordBatch.from_arrays([asked.column("query"), pa.array(least)], names=["query", "least"])

    return find


def _finder(queries: list[str], mean: float, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Search each shard of a task's documents for all queries in the given files."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, mean):
            for asked in read_rows(queries, QUERY_BATCH):
                yield _best(shard, asked, k)
            del shard  # before the next one is built

    return find


def _shards(batches: Iterator[pa.RecordBatch], mean: float) -> Iterator[Shard]:
    """Shards of neighbouring documents, by their number of postings."""
    parts, size = [], 0
    for batch in batches:
        for n in range(0, len(batch), _COUNTED):
            part = batch.slice(n, _COUNTED)
            terms, times, limits, sizes = term_counts(part.column(1).to_pylist())
            length = np.repeat(sizes, np.diff(limits))
            weights = times * (K1 + 1) / (times + K1 * (1 - B + B * length / max(mean, 1)))
            parts.append((part.column(0).to_numpy(), terms, weights, np.diff(limits)))
            size += len(terms)
            if size >= SHARD_POSTINGS:
                yield _shard(parts)
                size = 0
    if size:
        yield _shard(parts)


def _shard(parts: list[tuple[np.ndarray, ...]]) -> Shard:
    """A shard of all parts, which are let go."""
    ids, terms, weights, counts = (np.concatenate(p) for p in zip(*parts, strict=True))
    parts.clear()
    return Shard(ids, terms, weights, np.append(0, np.cumsum(counts)))


def _searched(shard: Shard, asked: pa.RecordBatch, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """What the shard finds for each query of a batch."""
    pairs = asked.column("terms")
    limits, values = pairs.offsets.to_numpy(), pairs.values
    terms, weights = values.field("term").to_numpy().view(np.uint64), values.field("weight").to_numpy()
    least = asked.column("least").to_pylist() if "least" in asked.schema.names else [0.0] * len(asked)
    for first, last, bound in zip(limits[:-1], limits[1:], least, strict=True):
        yield shard.search(terms[first:last], weights[first:last], k, bound)


def _best(shard: Shard, asked: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """The shard's best documents for each query of a batch."""
    found = list(_searched(shard, asked, k))
    query = asked.column("query").take(pa.array(np.repeat(np.arange(len(found)), [len(ids) for ids, _ in found])))
    return pa.RecordBatch.from_arrays([query, *(pa.array(np.concatenate(c)) for c in zip(*found, strict=True))], names=["query", "id", "score"])
