"""Ready-to-run text jobs: each takes a Spark session and a folder of tables and returns a DataFrame."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm import decontamination, language, near_copies, quality, search, sentence_pieces, toxicity, vector_codes
from cratedig.llm.archives import read_archives, write_archives
from cratedig.llm.byte_pairs import decoded, encoded
from cratedig.llm.manifest import row_digest, write_manifest
from cratedig.llm.repeated_passages import remove_repeated_passages
from cratedig.llm.token_counts import token_count
from cratedig.sources.tables import table_path, work_folder

# Labels of 16 bytes each that every executor can hold.
BROADCAST_LABELS = 2_000_000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _fold(folds: int) -> Column:
    """The fold of a document, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that have a label; texts are only shuffled if there are too many labels to broadcast."""
    few = labels.count() <= BROADCAST_LABELS
    return docs.join(F.broadcast(labels) if few else labels, "doc_id")


def _predictions(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic, learned from four fifths of the labelled documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _fold(5) == 0
    labels = _table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.fit(with_labels(docs.where(~held_out), labels))
    return _predictions(toxicity.with_score(docs, model), held_out, F.col("toxicity"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality, learned from two thirds of the labelled documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _fold(3) == 1
    labels = _table(spark, folder, "labels").select("doc_id", "quality")
    weights = quality.fit(with_labels(docs.where(~held_out), labels))
    return _predictions(docs, held_out, quality.score(docs, weights))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document is in."""
    return near_copies.near_copy_classes(_table(spark, folder, "documents"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without the passages that an earlier document or an earlier part of it has."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's size and number of tokens, and whether it exceeds a context of 2048 tokens."""
    docs = _table(spark, folder, "documents")
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(spark, "text").alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > 2048)


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of byte-pair ids, with digests of the ids and of the text decoded from them."""
    docs = _table(spark, folder, "documents").select("doc_id", encoded(spark, "text").alias("ids"))
    return docs.select("doc_id", "ids", decoded(spark, "ids").alias("bytes")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents that name theirs."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _fold(4) == 2
    chain = language.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predict(docs, chain).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents contain, with the place and the similarity."""
    return decontamination.benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each page as read back from archives that hold every payload once."""
    archives = write_archives(_table(spark, folder, "pages"), work_folder(spark, "archives"))
    found = read_archives(spark, archives)

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return found.select(
        page("id").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha2("payload", 256), F.substring_index("digest", ":", -1)).alias("payload_digest"),
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents, by BM25, for every hundredth document taken as a query with its whole text."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    queries = docs.where(F.col("doc_id") % 100 == 0).withColumnRenamed("doc_id", "query_id")
    return search.search(docs, queries)


def sentence_piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of sentence pieces, with digests of the ids and of the text decoded from them."""
    docs = _table(spark, folder, "documents").select("doc_id", sentence_pieces.encoded(spark, "text").alias("ids"))
    return docs.select("doc_id", "ids", sentence_pieces.decoded(spark, "ids").alias("decoded")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """A proof for each document against one root for all; a third is checked with its text in lower case, as if altered."""
    docs, capitals = _table(spark, folder, "documents"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.when(_fold(3) == 0, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    others = ["doc_id", "source", "lang", "n_chars"]
    rows = docs.select(F.col("lang").alias("tree"), F.col("doc_id").alias("id"), row_digest(*others, "text").alias("leaf"), row_digest(*others, altered).alias("claim"))
    return write_manifest(rows, work_folder(spark, "manifest")).withColumnRenamed("id", "doc_id").withColumn("verified", F.col("folded_root") == F.col("root"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's code of eight bytes, its error, and the error of all embeddings with its label."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    codes, codebooks = vector_codes.compress(vectors, work_folder(spark, "vector-codes"))
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    few = totals.count() <= BROADCAST_LABELS
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(F.broadcast(totals) if few else totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"),
    )
