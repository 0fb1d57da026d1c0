"""Read input tables from Parquet, CSV, JSON Lines or GeoJSON, using explicit schemas."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stayledger.algorithms.ranking import with_row_number
from stayledger.session import prepare_session
from stayledger.sources import files, geojson
from stayledger.sources.csv_files import read_csv
from stayledger.sources.schemas import CSV_HEADERS, SCHEMAS, REVISION_HEADER

FORMAT_BY_SUFFIX = {
    "csv": "csv",
    "json": "json",
    "jsonl": "json",
    "geojson": "geojson",
    "geojsonl": "geojsonl",
    "geojsons": "geojsonl",
}
GEOJSON_READERS = {
    "boundaries": geojson.read_boundaries,
    "street_layers": geojson.read_street_layers,
}
# Optional for backward compatibility with registry files that predate these columns.
OPTIONAL_REGISTRY_COLUMNS = (
    "last_seen",
    "review_count",
    "host_id",
    "host_name",
    "comments",
)
# Permit files are stored in year directories such as `2023` or `permit_year=2023`.
YEAR_FOLDER_PATTERN = r"/(?:permit_year=)?(-?\d+)/[^/]*$"


@dataclass(frozen=True)
class Location:
    """Path and read options for one input table.

    Attributes:
        path: A file, directory or glob.
        format: `parquet`, `csv`, `json` (one row per line), `geojson` or `geojsonl` (one feature
            per line). Inferred from the path's suffix by default, falling back to Parquet.
        constants: Literal values for missing columns, such as the city of a single-city export.
        number_rows: Generate row numbers for a CSV export that has no id column.
    """

    path: str
    format: str | None = None
    constants: Mapping[str, object] = field(default_factory=dict)
    number_rows: bool = False

    @property
    def file_format(self) -> str:
        """The explicit format if set, otherwise the one inferred from the path's suffix."""
        suffix = self.path.rstrip("/").removesuffix(".gz").rpartition(".")[2]
        return self.format or FORMAT_BY_SUFFIX.get(suffix, "parquet")


# Either a directory containing `<table>.parquet` for each table, or a table-to-location mapping.
Source = str | Mapping[str, str | Location]


def get_input_location(source: Source, table: str) -> Location:
    """Return the location of `table` in `source`."""
    if not isinstance(source, Mapping):
        return Location(f"{str(source).rstrip('/')}/{table}.parquet")
    if not is_input_configured(source, table):
        raise ValueError(f"No path was given for the input {table!r}")
    location = source[table]
    return location if isinstance(location, Location) else Location(str(location))


def is_input_configured(source: Source, table: str) -> bool:
    """Return whether `source` specifies a path for `table`, without checking that it exists."""
    return not isinstance(source, Mapping) or source.get(table) is not None


def read_input(
    spark: SparkSession,
    source: Source,
    table: str,
    extra_defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Read an input table with its schema from `SCHEMAS`, failing fast on an invalid path.

    `extra_defaults` maps additional, format-specific columns to the value to use when missing.
    """
    prepare_session(spark)
    location = get_input_location(source, table)
    schema = StructType.fromDDL(SCHEMAS[table])
    if location.file_format == "csv":
        df = _read_export(spark, location, table, schema)
    elif location.file_format in ("geojson", "geojsonl"):
        df = _read_geojson(spark, location, table)
    else:
        reader = spark.read.format(location.file_format).schema(schema)
        df = reader.options(mode="FAILFAST", timeZone="UTC").load(location.path)
    extra_cols = (
        F.col(name) if name in df.columns else default.alias(name)
        for name, default in (extra_defaults or {}).items()
    )
    return _conform_to_schema(df, location, schema, *extra_cols)


def stream_input(
    spark: SparkSession, source: Source, table: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a stream of its Parquet or JSON Lines files, oldest first."""
    prepare_session(spark)
    location = get_input_location(source, table)
    if location.file_format not in ("parquet", "json"):
        raise ValueError(f"{location.file_format} files cannot be read as a stream")
    path = location.path
    if files.is_file(spark, path):
        # The file stream source rejects a path to a single file, but accepts a glob that matches it.
        path = f"{path[:-1]}[{path[-1]}]"
    schema = StructType.fromDDL(SCHEMAS[table])
    reader = spark.readStream.format(location.file_format).schema(schema)
    reader = reader.options(
        mode="FAILFAST", timeZone="UTC", maxFilesPerTrigger=files_per_batch
    )
    return _conform_to_schema(reader.load(path), location, schema)


def compute_input_fingerprints(
    spark: SparkSession, source: Source, tables: Sequence[str]
) -> dict[str, str]:
    """Return a short digest per table that changes when a file is added, removed or modified.

    Only file paths, sizes and modification times are hashed, not file contents.
    """
    listing_dfs = [
        _list_input_files(spark, source, name).withColumn("table", F.lit(name))
        for name in tables
    ]
    digests_df = (
        reduce(DataFrame.union, listing_dfs).groupBy("table").agg(F.bit_xor("digest"))
    )
    digests = dict(digests_df.collect())
    return {
        table: short_digest(get_input_location(source, table), digests.get(table))
        for table in tables
    }


class IncrementalBatch(NamedTuple):
    """The rows read, whether they append to earlier reads, and the bookmark for the next read."""

    rows: DataFrame
    are_additions: bool
    mark: str


def read_incremental(
    spark: SparkSession, source: Source, table: str, bookmark: str | None
) -> IncrementalBatch:
    """Read the Parquet or JSON Lines files added since the read that returned `bookmark`.

    A bookmark holds the latest modification time and a digest of all files. If the files up to that
    time have changed (one was removed, rewritten or added with an old timestamp), this falls back
    to a full read. A file that arrives during a read may be returned again by the next one.
    """
    location = get_input_location(source, table)
    modified_at = F.col("written")
    bookmark_time = (bookmark or "").partition("-")[0]
    since_ms = int(bookmark_time) if bookmark_time.isdigit() else -1
    digest_exprs = F.bit_xor("digest"), F.bit_xor(
        F.when(modified_at <= since_ms, F.col("digest"))
    )
    latest_ms, full_digest, prior_digest = (
        _list_input_files(spark, source, table)
        .agg(F.max(modified_at), *digest_exprs)
        .first()
    )
    df = read_input(spark, source, table)
    is_incremental = bookmark == f"{since_ms}-{short_digest(location, prior_digest)}"
    if is_incremental:
        df = df.filter(F.unix_millis("_metadata.file_modification_time") > since_ms)
    return IncrementalBatch(
        df, is_incremental, f"{latest_ms or 0}-{short_digest(location, full_digest)}"
    )


def get_permit_years(source: Source, permits_df: DataFrame) -> set[int]:
    """Return the years covered by the `permits` input, including those with a header-only file."""
    location = get_input_location(source, "permits")
    if "permit_year" in location.constants:
        return {int(location.constants["permit_year"])}
    if location.file_format == "csv":
        year_matches = (
            re.search(YEAR_FOLDER_PATTERN, file_path)
            for file_path in permits_df.inputFiles()
        )
        return {int(match[1]) for match in year_matches if match}
    return {
        row.permit_year for row in permits_df.select("permit_year").distinct().collect()
    }


def short_digest(*values: object) -> str:
    """Return the first 12 hex digits of the SHA-256 hash of `repr(values)`."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:12]


def _list_input_files(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """List each file's modification time (`written`) and a `digest` of its path, size and time."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    return reader.load(get_input_location(source, table).path).select(
        F.unix_millis("modificationTime").alias("written"),
        F.xxhash64("path", "length", "modificationTime").alias("digest"),
    )


def _conform_to_schema(
    df: DataFrame, location: Location, schema: StructType, *extra_cols: Column
) -> DataFrame:
    source_types = {
        source_field.name: source_field.dataType for source_field in df.schema
    }

    def conform_column(target_field: StructField) -> Column:
        if target_field.name in location.constants:
            return F.lit(location.constants[target_field.name]).cast(
                target_field.dataType
            )
        if target_field.name not in source_types:
            raise ValueError(
                f"{location.path} has no {target_field.name}; give it as a constant"
            )
        source_col = F.col(target_field.name)
        if (
            source_types[target_field.name] != StringType()
            or target_field.dataType == StringType()
        ):
            return source_col
        cast_error = F.raise_error(
            F.concat(F.lit(f"{target_field.name} is not a whole number: "), source_col)
        )
        return F.when(
            source_col != "",
            F.coalesce(source_col.try_cast(target_field.dataType), cast_error),
        )

    return df.select(
        *(
            conform_column(target_field).alias(target_field.name)
            for target_field in schema
        ),
        *extra_cols,
    )


def _read_export(
    spark: SparkSession, location: Location, table: str, schema: StructType
) -> DataFrame:
    if table not in CSV_HEADERS:
        raise ValueError(f"{table} cannot be read from CSV")
    is_registry = table == "registry_rows"
    row_number_col = schema.names[0] if is_registry or location.number_rows else None
    headers = {
        name: header
        for name, header in CSV_HEADERS[table].items()
        if name in schema.names
        and name not in location.constants
        and name != row_number_col
    }
    revision_header = {"stamp": REVISION_HEADER} if is_registry else {}
    optional_cols = (
        [*OPTIONAL_REGISTRY_COLUMNS, *revision_header] if is_registry else []
    )
    df = read_csv(spark, location.path, headers | revision_header, optional_cols)
    if "city" in headers:
        df = df.fillna({"city": ""})
    if table == "permits":
        year = F.regexp_extract("source_file", YEAR_FOLDER_PATTERN, 1)
        error_message = F.concat(F.lit("No year in the folder name of "), "source_file")
        df = df.withColumn(
            "permit_year",
            F.when(year != "", year).otherwise(F.raise_error(error_message)),
        )
    if row_number_col:
        with_position_df = df.withColumn("place", F.monotonically_increasing_id())
        df = with_row_number(
            with_position_df, [], ["source_file", "place"], row_number_col
        )
    return df


def _read_geojson(spark: SparkSession, location: Location, table: str) -> DataFrame:
    if table not in GEOJSON_READERS:
        raise ValueError(f"{table} cannot be read from GeoJSON")
    return GEOJSON_READERS[table](
        spark, location.path, location.file_format == "geojsonl"
    )
