"""The store's eleven tables: declared schemas, reading, snapshots and schema changes.

A store lives in a folder with one Parquet dataset per table
(``<folder>/<table>.parquet``). A plain read takes the declared schema as it is; a
validating one fails on a missing or incompatible column and passes columns
through that the declaration does not name.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT, INT, TEXT, TS = LongType(), IntegerType(), StringType(), TimestampNTZType()
MONEY = DecimalType(10, 2)


def _schema(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


# Declared schema of every store table; the first column is the table's key.
SCHEMAS: dict[str, StructType] = {
    "genre": _schema(("genre_id", BIGINT), ("name", TEXT)),
    "media_type": _schema(("media_type_id", BIGINT), ("name", TEXT)),
    "artist": _schema(("artist_id", BIGINT), ("name", TEXT)),
    "album": _schema(("album_id", BIGINT), ("title", TEXT), ("artist_id", BIGINT)),
    "track": _schema(
        ("track_id", BIGINT), ("name", TEXT), ("album_id", BIGINT), ("media_type_id", BIGINT),
        ("genre_id", BIGINT), ("composer", TEXT), ("milliseconds", BIGINT),
    ),
    "playlist": _schema(("playlist_id", BIGINT), ("name", TEXT)),
    "playlist_track": _schema(("playlist_id", BIGINT), ("track_id", BIGINT)),
    "employee": _schema(
        ("employee_id", BIGINT), ("first_name", TEXT), ("last_name", TEXT), ("title", TEXT),
        ("phone", TEXT), ("fax", TEXT), ("email", TEXT),
    ),
    "store_customer": _schema(
        ("customer_id", BIGINT), ("first_name", TEXT), ("last_name", TEXT), ("company", TEXT),
        ("address", TEXT), ("city", TEXT), ("state", TEXT), ("country", TEXT),
        ("postal_code", TEXT), ("phone", TEXT), ("fax", TEXT), ("email", TEXT),
        ("support_rep_id", BIGINT),
    ),
    "invoice": _schema(
        ("invoice_id", BIGINT), ("customer_id", BIGINT), ("invoice_date", TS),
        ("billing_address", TEXT), ("billing_city", TEXT), ("billing_state", TEXT),
        ("billing_country", TEXT), ("billing_postal_code", TEXT),
    ),
    "invoice_line": _schema(
        ("invoice_line_id", BIGINT), ("invoice_id", BIGINT), ("track_id", BIGINT),
        ("unit_price", MONEY), ("quantity", INT),
    ),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Tables from outside the store's own exports, which few jobs need.
SIDE_SCHEMAS: dict[str, StructType] = {
    "album_release": _schema(("release_id", BIGINT), ("album_id", BIGINT), ("released", TEXT)),
    "customer_demographic": _schema(("customer_id", BIGINT), ("birth_year", INT), ("gender", TEXT)),
    "invoice_payment": _schema(("invoice_id", BIGINT), ("method", TEXT)),
}


# Bytes of store tables that a task reads or takes from a shuffle; their rows take about ten times as much room in memory.
TASK_BYTES = 8 << 20
# Bytes of a table for each partition that shuffles start from.
SHUFFLED_BYTES = 1 << 20


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds one of an incompatible type."""


def _compatible(found: DataType, declared: DataType) -> bool:
    if found == declared:
        return True
    integral = (IntegerType, LongType)
    if isinstance(declared, LongType) and isinstance(found, integral):
        return True
    if isinstance(declared, IntegerType) and isinstance(found, IntegerType):
        return True
    if isinstance(declared, DecimalType) and isinstance(found, DecimalType):
        return found.scale == declared.scale and found.precision <= declared.precision
    return False


def conform(df: DataFrame, table: str) -> DataFrame:
    """Check ``df`` against the declared schema and cast declared columns to it.

    Declared columns come first, in declared order; extra columns follow as
    they are. Raises :class:`SchemaMismatch` on a missing or mistyped column.
    """
    declared = (SCHEMAS | SIDE_SCHEMAS)[table]
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"{table}.{f.name} is missing")
        elif not _compatible(found[f.name], f.dataType):
            problems.append(f"{table}.{f.name} is {found[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    names = {f.name for f in declared.fields}
    extra = [F.col(c) for c in df.columns if c not in names]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields], *extra)


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def deal_finely(spark: SparkSession, path: str) -> None:
    """From now on, let the session deal rows to as many tasks as the table at ``path`` needs, so that tasks don't grow with it.

    Shuffles start from a number of partitions that grows with the table, and adaptive execution joins small ones.
    Settings that deal rows more finely already stay as they are.
    """
    in_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key, most in (
        ("spark.sql.files.maxPartitionBytes", TASK_BYTES),
        ("spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES),
        ("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 4 * TASK_BYTES),
    ):
        if in_bytes(spark.conf.get(key)) > most:
            spark.conf.set(key, f"{most}b")
    files, target = _file_system(spark, path)
    size = sum(files.getContentSummary(f.getPath()).getLength() for f in files.globStatus(target) or [])
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    least = int(spark.conf.get(key, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    if size > least * SHUFFLED_BYTES:
        spark.conf.set(key, -(-size // SHUFFLED_BYTES))


def read_table(spark: SparkSession, folder: str, table: str, validate: bool = False) -> DataFrame:
    """Read one store table from ``folder`` with its declared schema.

    By default the declared schema is handed to the reader, which skips schema
    inference; a file column of an incompatible type then fails the scan. With
    ``validate`` the file's own schema is inferred and checked first, so a
    missing column fails at once and extra columns pass through.
    """
    path = table_path(folder, table)
    deal_finely(spark, path)
    if validate:
        return conform(spark.read.parquet(path), table)
    return spark.read.schema((SCHEMAS | SIDE_SCHEMAS)[table]).parquet(path)


class Store:
    """The eleven store tables as lazy DataFrames, each read (or derived) on first use.

    A table is given either as a DataFrame or as a function returning one; a
    job that touches three tables never lists or reads the other eight.
    """

    def __init__(self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]):
        missing = set(TABLES) - set(tables)
        if missing:
            raise ValueError(f"missing tables: {sorted(missing)}")
        self._tables = dict(tables)

    @classmethod
    def read(cls, spark: SparkSession, folder: str, validate: bool = False) -> "Store":
        """The raw tables of a store folder, read on first use (see :func:`read_table`)."""
        return cls({t: (lambda t=t: read_table(spark, folder, t, validate)) for t in TABLES})

    def table(self, name: str) -> DataFrame:
        t = self._tables[name]
        if not isinstance(t, DataFrame):
            t = t()
            self._tables[name] = t
        return t

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLES}

    def with_tables(self, **changed: DataFrame | Callable[[], DataFrame]) -> "Store":
        return Store({**self._tables, **changed})

    def write(self, folder: str) -> None:
        """Write every table under ``folder`` (replacing what a previous run wrote there)."""
        for name, df in self.tables().items():
            write_snapshot(df, table_path(folder, name))


for _name in TABLES:
    setattr(Store, _name, property(lambda self, _n=_name: self.table(_n), doc=f"The ``{_name}`` table."))


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Persist a table as Parquet at ``path``, replacing an earlier snapshot there.

    Overwrite makes a rerun idempotent; callers must never pass a path the
    DataFrame itself reads from.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, made the session's checkpoint folder.

    Only a local session without that setting gets a fresh folder under the
    system's temporary folder instead; on a cluster, executors could not see it.

    Checkpoints are removed once no DataFrame needs them any more.
    """
    sc = spark.sparkContext
    sc._jsc.sc().conf().set("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    base = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return base or current
    if not base:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        import tempfile

        base = tempfile.mkdtemp(prefix="cratedig-")
    sc.setCheckpointDir(base)
    return base


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's outputs under the shared checkpoint folder."""
    return f"{checkpoint_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system of a path, and the path as it takes it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to its end, as the marker file tells that Spark leaves last."""
    files, marker = _file_system(spark, f"{path}/_SUCCESS")
    return files.exists(marker)


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version of a table that :func:`write_version` keeps."""
    done = [v for v in _versions(spark, path) if is_complete(spark, f"{path}/version={v}")]
    return f"{path}/version={max(done)}" if done else None


def _versions(spark: SparkSession, path: str) -> list[int]:
    files, target = _file_system(spark, path)
    names = [f.getPath().getName() for f in files.listStatus(target)] if files.exists(target) else []
    return [int(n.removeprefix("version=")) for n in names if n.startswith("version=")]


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Refresh the table at ``path`` by a complete new version, and read that back.

    Earlier versions stay, so whoever reads one can finish, and a write that stops half-way is never read. Give
    each table one writer at a time, and remove old versions when nobody needs them.
    """
    target = f"{path}/version={max(_versions(df.sparkSession, path), default=0) + 1}"
    df.write.parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


@contextmanager
def stored(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Keep ``df`` as a Parquet table in a fresh folder while the block runs, and remove that folder after it.

    For intermediate results that several actions of the block read. Nothing lazy may outlive the block.
    """
    spark = df.sparkSession
    path = work_folder(spark, purpose)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        files, target = _file_system(spark, path)
        files.delete(target, True)


def describe_table(df: DataFrame) -> DataFrame:
    """The columns of a table as ``(ordinal, column_name, data_type)``."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "ordinal INT, column_name STRING, data_type STRING")


def add_column(df: DataFrame, name: str, data_type: str) -> DataFrame:
    """Append a nullable column that is NULL in every existing row.

    Fails if a column of that name (ignoring case) already exists.
    """
    if any(c.lower() == name.lower() for c in df.columns):
        raise ValueError(f"column {name!r} already exists")
    return df.withColumn(name, F.lit(None).cast(data_type))


def ingest_summary(store: Store) -> DataFrame:
    """Per table: rows read, rows with a NULL key and rows repeating an earlier key."""
    parts = []
    for name, df in store.tables().items():
        key = df.columns[0]
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(F.col(key).isNull()).alias("null_key_rows"),
                F.count_distinct(F.col(key)).alias("distinct_keys"),
            ).select(
                F.lit(name).alias("table_name"),
                "row_count",
                "null_key_rows",
                (F.col("row_count") - F.col("null_key_rows") - F.col("distinct_keys")).alias("repeated_key_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
