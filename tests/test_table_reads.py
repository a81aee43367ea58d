"""How reading a table sets up the session for its size."""

from cratedig.sources import tables


def test_shuffles_start_from_more_partitions_for_a_larger_table(spark, scratch, monkeypatch):
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(key, None)
    spark.range(200_000).selectExpr("id AS genre_id", "uuid() AS name").write.parquet(f"{scratch}/genre.parquet")
    monkeypatch.setattr(tables, "SHUFFLED_BYTES", 1 << 12)
    try:
        genre = tables.read_table(spark, scratch, "genre")
        assert int(spark.conf.get(key)) > 1000
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == f"{tables.TASK_BYTES}b"
        assert genre.groupBy("name").count().count() == 200_000
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def test_a_task_takes_few_bytes_from_a_shuffle(spark, scratch):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.range(10).selectExpr("id AS genre_id", "'x' AS name").write.parquet(f"{scratch}/genre.parquet")
    spark.conf.set(key, "64m")
    try:
        tables.read_table(spark, scratch, "genre")
        assert int(spark.conf.get(key).removesuffix("b")) <= 8 << 20
    finally:
        spark.conf.set(key, before)
