"""Pruned search of one shard against sums over all of its documents."""

import numpy as np
import pytest

from cratedig.llm import search
from cratedig.llm.search import Shard


@pytest.fixture(scope="module")
def documents():
    """Made-up documents of 1 to 60 terms, frequent ones among them, and every tenth document twice."""
    rng = np.random.default_rng(7)
    docs = [np.unique((rng.random(rng.integers(1, 60)) ** 4 * 3000).astype(np.uint64)) for _ in range(900)]
    docs += docs[::10]
    weights = [(t % np.uint64(7) + np.uint64(1)) / (3.0 + len(t) / 30) for t in docs]
    return docs, weights


@pytest.mark.parametrize("part", [0.0, 0.6, 1.0])
def test_pruning_loses_no_document_that_reaches_the_threshold(documents, part):
    docs, weights = documents
    shard = Shard(np.arange(len(docs)), np.concatenate(docs), np.concatenate(weights), np.append(0, np.cumsum([len(d) for d in docs])))
    for asked in [*docs[::25], np.array([5, 10**12], dtype=np.uint64)]:
        factor = 1 + np.log1p(asked.astype(float))
        known = dict(zip(asked.tolist(), factor.tolist(), strict=True))
        score = np.array([sum(known.get(t, 0.0) * w for t, w in zip(d.tolist(), v.tolist(), strict=True)) for d, v in zip(docs, weights, strict=True)])
        best = sorted(np.flatnonzero(score > 0), key=lambda n: (-round(score[n], 9), n))[:10]
        least = part * score[best[-1]]
        ids, found = shard.search(asked, factor, 10, least)
        assert ids.tolist() == best and found == pytest.approx(score[best])


def test_thresholds_from_parts_of_the_documents_change_no_result(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(n, " ".join(f"w{int(w)}" for w in rng.random(rng.integers(1, 40)) ** 3 * 400)) for n in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    queries = docs.where("doc_id % 50 = 0").withColumnRenamed("doc_id", "query_id")
    plain = search.search(docs, queries).orderBy("query_id", "rank").collect()
    monkeypatch.setattr(search, "FIRST_DOCS", 20)
    steps = search.search(docs, queries).orderBy("query_id", "rank").collect()
    assert len(plain) == 300 and [r[:3] for r in plain] == [r[:3] for r in steps]


def test_tasks_get_few_texts_at_a_time(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(key, 10_000)
    docs = spark.createDataFrame([(1, "one two"), (2, "two three")], "doc_id long, text string")
    assert search.search(docs, docs.withColumnRenamed("doc_id", "query_id"), k=1).count() == 2
    assert int(spark.conf.get(key)) <= 2048
