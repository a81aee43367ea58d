"""From raw documents to token ids: five stages, each on all that the one before has kept.

Each stage takes the session, the documents and the folder of tables. Between two stages the documents are
written as a Parquet table, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm import decontamination, near_copies, repeated_passages, toxicity
from cratedig.llm.byte_pairs import decoded, encoded
from cratedig.llm.queries import with_labels
from cratedig.sources.tables import table_path, work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, by a model of the labelled ones."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", "toxic")
    model = toxicity.fit(with_labels(docs.select("doc_id", "text"), labels))
    return toxicity.with_score(docs, model, name="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.one_of_each(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of which nothing is left goes."""
    cut = repeated_passages.remove_repeated_passages(docs.withColumn("_was_empty", F.col("text") == ""))
    return cut.where("text is null or text != '' or _was_empty").drop("_was_empty").withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, and whether they decode to its text again."""
    ids = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text")).withColumn("ids", encoded(spark, "text"))
    return ids.select(
        "doc_id", "lang", "source", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        (decoded(spark, "ids") == F.encode("text", "UTF-8")).alias("decodes_back"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn, over the table of documents."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
