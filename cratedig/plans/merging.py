"""Merging what was entered twice: one id is kept for each person, recording, artist or name.

Every merge first works out a table of replaced ids, ``(old_id, kept_id)``, and
applies it wherever the ids occur. The merged tables are written as a new
snapshot, together with the replaced ids, so a merge can be traced and undone.
A second run on a merged snapshot finds nothing to replace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.operators.quality import customer_duplicate_clusters, dedup_by_key
from cratedig.sources.tables import read_table, table_path, write_snapshot

REPLACED = "replaced_id"


def replaced_ids(rows: DataFrame, key: str, same: list[str | Column]) -> DataFrame:
    """The ids of rows that agree in all of ``same`` with a row of a smaller id, and the least such id.

    A NULL agrees with nothing.
    """
    named = rows.select(F.col(key).alias("old_id"), *[(F.col(c) if isinstance(c, str) else c).alias(f"same_{n}") for n, c in enumerate(same)]).dropna()
    labels = named.columns[1:]
    kept = named.groupBy(labels).agg(F.min("old_id").alias("kept_id"), F.max("old_id").alias("last_id")).where("kept_id != last_id")
    return named.join(kept, labels).where("old_id != kept_id").select("old_id", "kept_id").distinct()


def with_kept_ids(rows: DataFrame, column: str, replaced: DataFrame) -> DataFrame:
    """The rows with replaced ids in ``column`` exchanged for the kept ones; other ids stay."""
    exchanged = rows.join(replaced, F.col(column) == F.col("old_id"), "left").withColumn(column, F.coalesce("kept_id", column))
    return exchanged.select(*rows.columns)


def without_replaced(rows: DataFrame, key: str, replaced: DataFrame) -> DataFrame:
    return rows.join(replaced.select(F.col("old_id").alias(key)), key, "left_anti").select(*rows.columns)


def _written_ids(spark: SparkSession, target: str, replaced: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the replaced ids of all tables as one, and return each table's, read back."""
    path = table_path(target, REPLACED)
    for n, (table, ids) in enumerate(replaced.items()):
        ids.select(F.lit(table).alias("table_name"), "old_id", "kept_id").write.mode("append" if n else "overwrite").parquet(path)
    written = spark.read.parquet(path)
    return {table: written.where(F.col("table_name") == table).select("old_id", "kept_id") for table in replaced}


def merge_store_duplicates(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Merge customers who are one person and tracks that are one recording, and return the merged sales lines.

    Customers are one person when a shared email or phone links them. Tracks are one recording when name, album,
    genre and length agree. The customer, track, invoice, invoice line and playlist tables are written to ``target``.
    A line that was delivered repeatedly is returned once, with the kept customer of its invoice.
    """
    tables = {t: read_table(spark, source, t, validate=True) for t in ("store_customer", "track", "invoice", "invoice_line", "playlist_track")}
    people = customer_duplicate_clusters(tables["store_customer"]).where("customer_id != cluster_id")
    replaced = _written_ids(spark, target, {
        "store_customer": people.select(F.col("customer_id").alias("old_id"), F.col("cluster_id").alias("kept_id")),
        "track": replaced_ids(tables["track"], "track_id", ["name", "album_id", "genre_id", "milliseconds"]),
    })
    person, recording = replaced["store_customer"], replaced["track"]
    merged = {
        "store_customer": without_replaced(tables["store_customer"], "customer_id", person),
        "track": without_replaced(tables["track"], "track_id", recording),
        "invoice": with_kept_ids(tables["invoice"], "customer_id", person),
        "invoice_line": with_kept_ids(tables["invoice_line"], "track_id", recording),
        "playlist_track": with_kept_ids(tables["playlist_track"], "track_id", recording).dropDuplicates(["playlist_id", "track_id"]),
    }
    for name, rows in merged.items():
        write_snapshot(rows, table_path(target, name))
    lines = dedup_by_key(read_table(spark, target, "invoice_line"), "invoice_line_id")
    buyers = read_table(spark, target, "invoice").select("invoice_id", "customer_id")
    return lines.join(buyers, "invoice_id", "left").select("invoice_line_id", "invoice_id", "track_id", "customer_id", "unit_price", "quantity")


def _name(column: str) -> Column:
    """A name as it is compared: without the spaces around it and in lower case; blank ones name nothing."""
    plain = F.lower(F.trim(column))
    return F.when(plain != "", plain)


def merge_catalogue_duplicates(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Merge genres, media types, artists and albums that were entered under several ids, and return the replaced ids.

    Albums are one when title and artist agree, once artists are merged. Albums, tracks and releases then point to
    kept ids. The six tables are written to ``target``.
    """
    names = {"genre": "genre_id", "media_type": "media_type_id", "artist": "artist_id"}
    tables = {t: read_table(spark, source, t, validate=True) for t in (*names, "album", "track", "album_release")}
    replaced = {t: replaced_ids(tables[t], key, [_name("name")]) for t, key in names.items()}
    album = with_kept_ids(tables["album"], "artist_id", replaced["artist"])
    replaced["album"] = replaced_ids(album, "album_id", [_name("title"), "artist_id"])
    replaced = _written_ids(spark, target, replaced)
    track = tables["track"]
    for table, key in {"genre": "genre_id", "media_type": "media_type_id", "album": "album_id"}.items():
        track = with_kept_ids(track, key, replaced[table])
    merged = {t: without_replaced(tables[t], key, replaced[t]) for t, key in names.items()} | {
        "album": without_replaced(album, "album_id", replaced["album"]),
        "track": track,
        "album_release": with_kept_ids(tables["album_release"], "album_id", replaced["album"]),
    }
    for name, rows in merged.items():
        write_snapshot(rows, table_path(target, name))
    return spark.read.parquet(table_path(target, REPLACED)).select("table_name", "old_id", "kept_id")
