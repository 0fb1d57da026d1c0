"""Readers for manually edited copies of the registry.

Both readers return the registry columns as strings, plus each row's source `copy`, a `line_no`
that increases within that copy, its revision `stamp`, and the columns `absent` from its file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayledger.session import prepare_session
from stayledger.sources import files
from stayledger.sources.csv_files import read_csv
from stayledger.sources.inputs import (
    Source,
    get_input_location,
    read_input,
    short_digest,
)
from stayledger.sources.schemas import CSV_HEADERS, SCHEMAS, REVISION_HEADER


def read_copies(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read registry CSVs from files, directories or globs, treating each file as one copy.

    A copy may contain any subset of the rows and columns, in any order; only the id is required.
    """
    prepare_session(spark)
    column_names = StructType.fromDDL(SCHEMAS["registry_rows"]).names[1:]
    headers = {name: CSV_HEADERS["registry_rows"][name] for name in column_names} | {
        "stamp": REVISION_HEADER
    }
    return (
        read_csv(spark, paths, headers, optional=headers.keys() - {"listing_id"})
        .withColumnRenamed("source_file", "copy")
        .withColumn("line_no", F.monotonically_increasing_id())
        .fillna({"city": ""})
    )


def read_curated(spark: SparkSession, source: Source) -> DataFrame:
    """Read the `registry_rows` input as a single copy, regardless of format or file count."""
    copy_name = files.qualify_path(
        spark, get_input_location(source, "registry_rows").path
    )
    defaults = {
        "stamp": F.lit(None).cast("string"),
        "absent": F.array().cast("array<string>"),
    }
    return read_input(spark, source, "registry_rows", defaults).withColumn(
        "copy", F.lit(copy_name)
    )


def compute_copy_digests(df: DataFrame, *, numbered: bool = False) -> dict[str, str]:
    """Return a short content digest per copy, independent of its name. Collects one row per copy.

    Row order affects the digest only with `numbered`, which requires rows numbered from 1.
    """
    content_cols = [name for name in df.columns if name not in ("copy", "absent")]
    row_struct = F.struct(
        *(name for name in content_cols if numbered or name != "line_no")
    )
    agg_exprs = F.count("*"), F.sum(
        F.xxhash64(F.to_json(row_struct)).cast("decimal(28)")
    )
    copy_stats = df.groupBy("copy").agg(*agg_exprs).collect()
    return {
        copy_name: short_digest(row_count, hash_sum)
        for copy_name, row_count, hash_sum in copy_stats
    }
