"""Read and write spreadsheet-style CSV with a header row, preserving field values exactly."""

from __future__ import annotations

import csv
import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby
from pathlib import Path
from urllib.parse import unquote

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stayledger.sources import files

# Spark's defaults would escape quotes with a backslash, trim fields and quote empty ones.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Match a line that ends inside a quoted field: any complete fields, then an unterminated one.
OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
UNTERMINATED_LINE_PATTERN = rf'^(?:(?:{OPEN_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{OPEN_QUOTED_FIELD_PATTERN}\z'


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    headers: Mapping[str, str],
    optional: Collection[str] = (),
) -> DataFrame:
    """Read the columns in `headers` (column name to CSV header) as strings, plus `source_file`.

    Spark assumes that all files in a scan share one schema, so files are grouped by header row,
    which lets each file reorder columns or have extra ones. A missing header raises ValueError
    unless its column is `optional`, in which case it is null and listed in the `absent` column.
    Files are split across tasks unless a field contains a line break, since record boundaries can
    then only be found by reading from the start of the file.
    """
    files_by_layout = defaultdict(list)
    layouts_df = _scan_file_layouts(
        spark, [paths] if isinstance(paths, str) else list(map(str, paths))
    )
    for file_path, header_line, is_multiline in sorted(layouts_df.collect()):
        files_by_layout[tuple(next(csv.reader([header_line]))), is_multiline].append(
            unquote(file_path)
        )

    def read_file_group(
        file_headers: tuple[str, ...], multiline: bool, file_paths: list[str]
    ) -> DataFrame:
        def resolve_column(name: str, header: str) -> Column:
            if header in file_headers:
                return F.col(f"cell_{file_headers.index(header)}").alias(name)
            if name in optional:
                return F.lit(None).cast("string").alias(name)
            raise ValueError(f"{file_paths[0]} lacks the header {header!r}")

        schema = ", ".join(f"cell_{index} string" for index in range(len(file_headers)))
        columns = [resolve_column(name, header) for name, header in headers.items()]
        escaped_paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", file_path) for file_path in file_paths
        ]
        df = (
            spark.read.schema(schema)
            .options(**CSV_OPTIONS, multiLine=multiline)
            .csv(escaped_paths)
        )
        missing_cols = F.array(
            *(
                F.lit(name)
                for name, header in headers.items()
                if header not in file_headers
            )
        )
        return df.select(
            *columns,
            F.col("_metadata.file_path").alias("source_file"),
            missing_cols.cast("array<string>").alias("absent"),
        )

    dfs = [
        read_file_group(*layout, file_paths)
        for layout, file_paths in files_by_layout.items()
    ]
    return reduce(
        DataFrame.unionByName,
        dfs or [read_file_group(tuple(headers.values()), False, [])],
    )


def _scan_file_layouts(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Scan the files in parallel for each one's header line and whether it has multiline fields."""
    for path in paths:
        if not files.glob_exists(spark, path):
            raise FileNotFoundError(f"Path does not exist: {path}")
    line = F.col("value")
    lines_df = spark.read.text(paths, recursiveFileLookup=True).select(
        line,
        "_metadata.file_path",
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
        (line.contains('"') & line.rlike(UNTERMINATED_LINE_PATTERN)).alias(
            "is_unfinished"
        ),
    )
    # With `collect_set`, Spark finds the first line by hash aggregation instead of sorting all lines.
    is_multiline = F.array_contains(F.collect_set("is_unfinished"), True)
    return lines_df.groupBy("file_path").agg(F.min_by(line, "place"), is_multiline)


def write_csv(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write UTF-8 CSV with a header row and doubled quotes, partitioned by `partition_cols`.

    Sort order is preserved when a directory's files are read in name order. Each task commits its
    own files (output committer v2), which is much faster for thousands of partitions but is not
    atomic: the output is complete only once this function returns.
    """
    writer = df.write.options(**CSV_OPTIONS).partitionBy(*partition_cols)
    writer.option("mapreduce.fileoutputcommitter.algorithm.version", "2").csv(path)


def write_small_csv_folders(df: DataFrame, path: str, id_column: str) -> None:
    """Like `write_csv`, for many small partitions; `df` must be sorted by the integer `id_column`.

    On a mounted file system, Hadoop without its native library spawns a process per file and
    directory to set permissions, which takes far longer than the write itself. On such file systems,
    tasks write the Spark-formatted lines directly. A retried task overwrites its files, so the
    partitioning of `df` must be deterministic.
    """
    scheme, _, root = files.qualify_path(df.sparkSession, path).partition(":")
    if scheme != "file":
        write_csv(df, path, id_column)
        return

    def write_partition(rows: Iterator[Row]) -> None:
        file_name = f"part-{TaskContext.get().partitionId():05d}.csv"
        for (partition_value, header), group in groupby(rows, lambda row: row[:2]):
            partition_dir = Path(root, f"{id_column}={partition_value}")
            partition_dir.mkdir(parents=True, exist_ok=True)
            temp_path = partition_dir / f".{uuid.uuid4().hex}"
            with temp_path.open("wb") as file:
                file.write(header + b"\n")
                file.writelines(row.line + b"\n" for row in group)
            temp_path.replace(partition_dir / file_name)

    def to_csv_line(columns: Iterator[Column]) -> Column:
        return F.to_csv(F.struct(*columns), CSV_OPTIONS).cast("binary")

    column_names = df.drop(id_column).columns
    df.select(
        F.coalesce(
            F.col(id_column).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")
        ),
        to_csv_line(map(F.lit, column_names)).alias("header"),
        to_csv_line(map(F.col, column_names)).alias("line"),
    ).foreachPartition(write_partition)
