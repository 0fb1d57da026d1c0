"""DataFrame helpers for corpus operators: materialization, size-aware joins and salted aggregates."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.session import prepare_session, get_shared_dir
from stayledger.sources import files

# Assumes narrow rows, for which the broadcast hash table takes tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
# Capped because every task emits the set of salts it has seen for each group.
MAX_SALTS = 1024
SMALL_FILE_BYTES = 128 << 20
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}

SaveFunction = Callable[[DataFrame], DataFrame]


def read_table(
    spark: SparkSession, folder: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read the table at `<folder>/<name>.parquet`.

    With `spread`, a single small file is repartitioned across all cores so that it is not
    processed by just one task.
    """
    path = f"{str(folder).rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    if (
        spread
        and files.is_file(spark, path)
        and files.get_file_size(spark, path) < SMALL_FILE_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the directory shared by all executors."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def saved(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `rows` as a Parquet table that survives executor loss, and read it back.

    This truncates the lineage, so Spark is configured to delete upstream shuffle files immediately.
    """
    spark = rows.sparkSession
    prepare_session(spark)
    path = path or new_scratch_path(spark, "table")
    with configured(spark, {SHUFFLE_CLEANUP_KEY: "true"}):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def materialize_bucketed(
    rows: DataFrame, column: str, n_buckets: int, path: str
) -> DataFrame:
    """Materialize `rows` like `saved`, but as a table bucketed by `column`.

    Each task writes one file per bucket, so it should hold only a few buckets. Row order is
    preserved. Bucketing metadata requires the catalog, so the table is registered there only until
    it has been loaded.
    """
    spark = rows.sparkSession
    table_name = f"buckets_{uuid.uuid4().hex}"
    prepare_session(spark)
    writer = rows.write.bucketBy(n_buckets, column).option(
        "path", files.qualify_path(spark, path)
    )
    try:
        with configured(spark, {SHUFFLE_CLEANUP_KEY: "true", **CONCURRENT_WRITER_CONF}):
            writer.saveAsTable(table_name, "parquet", compression="zstd")
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def scratch(spark: SparkSession) -> Iterator[SaveFunction]:
    """Yield a variant of `saved` whose tables are deleted when the context exits."""
    with files.scratch_folder(spark) as folder:
        yield lambda rows: saved(rows, f"{folder}/{uuid.uuid4().hex}")


def broadcast_if_small(rows: DataFrame, collection: str | None = None) -> DataFrame:
    """Count a materialized, narrow table and hint a broadcast join if small, else a sort-merge join.

    If the table has an array or map column, pass it as `collection` to count its elements instead.
    """
    size = (
        rows.select(F.explode_outer(collection)).count() if collection else rows.count()
    )
    return F.broadcast(rows) if size <= MAX_BROADCAST_ROWS else rows.hint("merge")


def filter_by_ids(rows: DataFrame, id_column: str, ids: DataFrame) -> DataFrame:
    """Return rows whose id is in the single-column table `ids`, using a null-safe semi join."""
    return _join_on_ids(rows, id_column, ids, "left_semi")


def exclude_ids(rows: DataFrame, id_column: str, ids: DataFrame) -> DataFrame:
    """Return rows whose id is not in the single-column table `ids`, using a null-safe anti join."""
    return _join_on_ids(rows, id_column, ids, "left_anti")


def _join_on_ids(
    rows: DataFrame, id_column: str, ids: DataFrame, how: str
) -> DataFrame:
    ids = ids.toDF("listed_id")
    return rows.join(ids, rows[id_column].eqNullSafe(ids["listed_id"]), how)


def with_salted_totals(
    rows: DataFrame, keys: Sequence[str], salt_column: str, *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, salting the join to spread skewed keys across tasks.

    The salt is a hash of `salt_column`. Groups are partially aggregated before the shuffle, and the
    results are replicated only to the salts present in each group, so small groups add no overhead.
    Keys must not be null, and `rows` is evaluated twice.
    """
    n_salts = min(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS
    )
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(salt_column), F.lit(n_salts)))
    group_totals = salted.groupBy(*keys).agg(
        *aggregates, F.collect_set("_salt").alias("_salt")
    )
    totals_per_salt = group_totals.withColumn("_salt", F.explode("_salt"))
    return salted.join(totals_per_salt.hint("merge"), [*keys, "_salt"]).drop("_salt")


def draw(*columns: str) -> Column:
    """Hash `columns` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53


def sample_prefilter(number: Column, n_rows: Column | int, sample_size: int) -> Column:
    """Build a loose prefilter for the `sample_size` lowest `draw` values, to shuffle fewer rows."""
    return number * n_rows < 2 * sample_size + 50


def text_or_empty(column: str) -> Column:
    """Return `column` with nulls replaced by the empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def get_column_type(rows: DataFrame, column: str) -> str:
    """Return a column's data type as a schema type string."""
    return rows.select(column).schema[0].dataType.simpleString()
