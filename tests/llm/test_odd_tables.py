"""Text jobs on empty tables, without labels, and on a very long text."""

import pytest

import corpus_pipeline
from cratedig.llm import queries

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
JOBS = [
    queries.toxicity_scores, queries.quality_scores, queries.near_copy_classes, queries.without_repeated_passages, queries.token_counts,
    queries.byte_pair_round_trip, queries.document_languages, queries.benchmark_leaks, queries.archived_pages, queries.similar_documents,
    queries.sentence_piece_round_trip, queries.document_manifest, queries.compressed_vectors, corpus_pipeline.run,
]


def write(spark, folder, **rows):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    write(spark, folder)
    return folder


@pytest.fixture(scope="module")
def unlabelled(spark, tmp_path_factory):
    """Documents that nothing is known about, one of them with two million characters."""
    long = " ".join(f"word{n % 5000} {n}." for n in range(150_000))
    assert len(long) > 2_000_000
    texts = [long, "", None, "A short text.", "A short text.", "12 !"]
    folder = str(tmp_path_factory.mktemp("unlabelled"))
    write(spark, folder, documents=[(n, t, None, None, None) for n, t in enumerate(texts)])
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_empty_tables_give_empty_results(spark, empty, job):
    assert job(spark, empty).count() == 0


@pytest.mark.parametrize("job", [queries.toxicity_scores, queries.quality_scores, queries.document_languages], ids=lambda j: j.__name__)
def test_every_document_has_a_result_without_labels(spark, unlabelled, job):
    rows = job(spark, unlabelled).collect()
    assert sorted(r.doc_id for r in rows) == list(range(6)) and all(0 <= r.score <= 1 for r in rows)
    if "lang_pred" in rows[0]:
        assert {r.lang_pred for r in rows} == {"und"}


@pytest.mark.parametrize("job", [queries.token_counts, queries.byte_pair_round_trip, queries.sentence_piece_round_trip, queries.document_manifest, queries.near_copy_classes], ids=lambda j: j.__name__)
def test_every_document_has_a_result_however_long(spark, unlabelled, job):
    assert sorted(r.doc_id for r in job(spark, unlabelled).collect()) == list(range(6))


def test_the_pipeline_keeps_what_is_clean(spark, unlabelled):
    rows = corpus_pipeline.run(spark, unlabelled).collect()
    assert all(r.decodes_back for r in rows) and {0, 3} <= {r.doc_id for r in rows} and 4 not in {r.doc_id for r in rows}
