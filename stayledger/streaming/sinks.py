"""Helpers for running a stream over all available files and writing to idempotent sinks.

No stream here has a watermark: pages and deeds arrive weeks or years late and must not be dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from stayledger.sources.files import scratch_folder
from stayledger.sources.outputs import Output, SnapshotTable

FILES_PER_BATCH = 1000


@contextmanager
def detached(batch: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Write a micro-batch to a temporary shared folder and yield it read back in `spark`.

    A stateful stream's session has adaptive query execution disabled, so joins planned there could
    neither split skewed partitions nor broadcast a side that turns out to be small at runtime.
    """
    with scratch_folder(spark) as folder:
        yield Output(spark, folder).save("batch", batch)


def _run_available_now(writer: DataStreamWriter, table_path: str) -> None:
    writer = writer.option("checkpointLocation", f"{table_path}/_checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()


def run_foreach_batch(
    stream: DataFrame,
    table: SnapshotTable,
    process_batch: Callable[[DataFrame, int], object],
) -> DataFrame:
    """Run `stream` in update mode with `process_batch` writing to `table`, then read the table.

    After a restart, the interrupted micro-batch is replayed with the same batch ID.
    """
    _run_available_now(
        stream.writeStream.outputMode("update").foreachBatch(process_batch), table.path
    )
    if not table.exists():
        # No files have arrived yet; process an empty batch to initialize the table's schema.
        empty_df = table.spark.range(0).select().to(stream.schema.toNullable())
        process_batch(empty_df, -1)
    return table.read()


def run_file_sink(stream: DataFrame, out: Output, name: str) -> DataFrame:
    """Append a stream to a table through Spark's exactly-once file sink, then read the table."""
    path = out.path(name)
    _run_available_now(stream.writeStream.format("parquet").option("path", path), path)
    return out.spark.read.schema(stream.schema).parquet(path)
