"""Helpers for running this package's NumPy and Arrow functions inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import stayledger
from stayledger.llm.frames import new_scratch_path
from stayledger.sources import files

# Target bytes of text to process at a time. A longer document is still processed whole.
SLICE_BYTES = 2 << 20
# The JVM and the Python worker each hold a full batch off-heap, which can reach 64 MB by default.
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6_000_000

Batches = Iterable[pa.RecordBatch]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they need not install it."""
    if spark.sparkContext in _contexts_with_package:
        return
    root = Path(stayledger.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(root.rglob("*.py")):
            archive.writestr(str(module.relative_to(root.parent)), module.read_bytes())
    path = files.qualify_path(spark, new_scratch_path(spark, "stayledger") + ".zip")
    files.write_small_file(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def _configure_session(spark: SparkSession) -> None:
    ship_package(spark)
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, BATCH_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[..., Batches],
    schema: StructType | str,
    **kwargs: object,
) -> DataFrame:
    """Apply `func` to each partition as an iterator of Arrow batches, forwarding `kwargs`."""
    _configure_session(df.sparkSession)

    def apply(batches: Batches) -> Batches:
        with _release_memory_on_exit():
            yield from func(batches, **kwargs)

    return df.mapInArrow(apply, schema)


def map_column(
    spark: SparkSession,
    column: Column,
    func: Callable[..., Iterable[pa.Array]],
    result_type: str,
    **kwargs: object,
) -> Column:
    """Apply `func` to `column` as an iterator Arrow UDF that returns one value per input value.

    The other columns stay in the JVM, so rows can be filtered on the result without a join.
    """
    _configure_session(spark)

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _release_memory_on_exit():
            yield from func(arrays, **kwargs)

    return F.arrow_udf(apply, result_type)(column)


@contextmanager
def _release_memory_on_exit() -> Iterator[None]:
    """Share NumPy's allocator with Arrow and release unused memory on exit, as workers are reused."""
    pa.set_memory_pool(pa.system_memory_pool())
    yield
    pa.system_memory_pool().release_unused()


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[..., pa.Table],
    schema: StructType | str,
    **kwargs: object,
) -> DataFrame:
    """Apply `func` to each group as an Arrow table, with `kwargs`. Group size must be bounded."""
    _configure_session(df.sparkSession)

    def apply(group: pa.Table) -> pa.Table:
        return func(group, **kwargs)

    return df.groupBy(*keys).applyInArrow(apply, schema)


def slice_batches(
    batches: Batches, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `size` bytes of `text` each."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        starts = np.flatnonzero(np.diff(cumulative_bytes // size, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def to_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of an array of non-null strings."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_string_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a zero-copy string array from `data` and 64-bit `offsets`; inverts `to_string_buffers`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer `values` between consecutive offsets. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


def open_output_stream(uri: str) -> pa.NativeFile:
    """Open a new file on a shared mount, HDFS or an object store, from inside a task."""
    file_system, path = _resolve_filesystem(uri)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_input_file(uri: str) -> pa.NativeFile:
    """Open a file on shared storage for random-access reads, from inside a task."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)
