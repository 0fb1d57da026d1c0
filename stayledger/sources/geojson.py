"""Read GeoJSON files of any size and layout, splitting large collections across tasks.

Spark splits each file, `json_chunks` locates the features in each chunk, and a group-by reassembles
features that span chunk boundaries. No row ever holds more than one feature or one chunk. The rest
of a document, without its features, is its envelope, which identifies the document type.

GeoJSON text sequences (RFC 8142) have one feature per line and are read with `by_line`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stayledger.algorithms import json_chunks
from stayledger.algorithms.joins import skew_join
from stayledger.algorithms.ranking import with_row_number, with_preceding_total
from stayledger.functions.barriers import with_pushdown_barrier
from stayledger.functions.documents import parse_json_object
from stayledger.session import checkpointed

CHUNK_BYTES = 1 << 20
# A feature, or a standalone geometry file, must fit in one row and one VARIANT value.
MAX_FEATURE_BYTES = 128 << 20
RECORD_SEPARATOR = "\x1e"
ENVELOPE_SCHEMA = "type: string, features: array<string>"
COLLECTION_START = '{"type": "FeatureCollection", "features": ['
COLLECTION_END = "]}"


def read_boundaries(spark: SparkSession, path: str, by_line: bool = False) -> DataFrame:
    """Read one boundary per feature, numbered from 1 in file path order.

    A file may hold a FeatureCollection, a single feature or a bare geometry. Unnamed boundaries are
    named after their file. A malformed feature, or a file that is not one complete document, still
    produces a row so that it is reported as an invalid shape.
    """
    features_df = (_read_sequences if by_line else _read_documents)(
        spark, path, F.col("n_rows")
    )
    feature_schema = "geometry: string, properties: struct<name: string>"
    encoded_name = F.replace(
        F.substring_index("file", "/", -1), F.lit("+"), F.lit("%2B")
    )
    file_stem = F.regexp_replace(F.url_decode(encoded_name), r"\.[^.]*(\.gz)?$", "")
    return features_df.select(
        "*", with_pushdown_barrier(feature=parse_json_object("text", feature_schema))
    ).select(
        (F.col("n_earlier") + F.coalesce("index", F.lit(0)) + 1).alias("boundary_id"),
        F.lit("neighborhood").alias("layer"),
        F.coalesce("feature.properties.name", file_stem).alias("boundary_name"),
        F.coalesce("feature.geometry", "text").alias("geojson"),
    )


def read_street_layers(
    spark: SparkSession, path: str, by_line: bool = False
) -> DataFrame:
    """Read one row per feature, treating each file as a layer numbered from 1 in path order.

    Each feature is wrapped in its own FeatureCollection, and `first_feature` is its index in the
    file. A file that is not a complete collection produces one row with a null `first_feature`.
    """
    reader = (
        _read_sequences
        if by_line
        else partial(_read_documents, of_type="FeatureCollection")
    )
    features_df = reader(spark, path, F.lit(1))
    collection_json = F.concat(F.lit(COLLECTION_START), "text", F.lit(COLLECTION_END))
    return features_df.select(
        (F.col("n_earlier") + 1).alias("layer_id"),
        F.col("index").cast("int").alias("first_feature"),
        F.when(F.isnull("index"), F.col("text"))
        .otherwise(collection_json)
        .alias("geojson"),
    )


def _read_sequences(spark: SparkSession, path: str, weight: Column) -> DataFrame:
    """Read one feature per non-blank line, returning the same columns as `_read_documents`."""
    trimmed_text = F.ltrim("text", F.lit(RECORD_SEPARATOR))
    lines_df = _read_delimited_text(spark, path, "\n").withColumn("text", trimmed_text)
    features_df = lines_df.where(F.col("text").rlike(r"\S"))
    numbered_df = with_row_number(
        features_df, ["file"], ["split", "chunk"], "number", "n_rows"
    )
    row_counts_df = numbered_df.where("number = 1").select("file", "n_rows")
    offsets_df = with_preceding_total(row_counts_df, ["file"], weight, "n_earlier")
    index = (F.col("number") - 1).alias("index")
    return skew_join(numbered_df, offsets_df, ["file"], "left").select(
        "file", "n_earlier", index, "text"
    )


def _read_documents(
    spark: SparkSession, path: str, weight: Column, of_type: str | None = None
) -> DataFrame:
    """Return the `text` and `index` of each feature in complete collections (`of_type`, if given).

    Any other `file` produces its envelope with a null index. `n_earlier` is the sum of `weight` over
    all preceding files; `weight` may reference `n_rows`, the number of rows a file produces.
    """
    pieces = checkpointed(
        _split_into_fragments(checkpointed(_read_chunks(spark, path)))
    )
    feature_count = F.coalesce(F.max("n_begun"), F.lit(0)).alias("n_features")
    chunk_counts_df = pieces.groupBy("file", "split", "chunk").agg(feature_count)
    feature_offset = _sum_preceding_chunks("n_features").alias("n_before")
    offsets_df = checkpointed(
        chunk_counts_df.select("file", "chunk", "n_features", feature_offset)
    )
    index = (F.col("n_before") + F.col("n_begun") - 1).alias("index")
    _validate_feature_sizes(pieces, offsets_df, index)

    envelope = F.col("frame")
    is_collection = envelope["features"].isNotNull()
    if of_type:
        is_collection &= envelope["type"].eqNullSafe(of_type)
    envelopes_df = (
        _concat_fragments(
            pieces.where(F.isnull("n_begun") & (F.length("text") > 0)), ["file"]
        )
        .join(
            offsets_df.groupBy("file").agg(F.sum("n_features").alias("n_features")),
            "file",
        )
        .select(
            "*", with_pushdown_barrier(frame=parse_json_object("text", ENVELOPE_SCHEMA))
        )
        .select(
            "file",
            "text",
            is_collection.alias("is_collection"),
            F.when(is_collection, F.col("n_features")).otherwise(1).alias("n_rows"),
        )
    )
    envelopes_df = checkpointed(
        with_preceding_total(envelopes_df, ["file"], weight, "n_earlier")
    )
    valid_offsets_df = offsets_df.join(
        envelopes_df.where("is_collection").select("file", "n_earlier"), "file"
    )
    indexed_df = _join_chunk_metadata(
        pieces.dropna(subset="n_begun"), valid_offsets_df.drop("file")
    ).select("*", index)
    keys = ["file", "n_earlier", "index"]
    complete_df = indexed_df.where("is_whole").select(
        *keys, F.col("text").cast("string")
    )
    non_collections_df = envelopes_df.where(~F.col("is_collection")).select(
        "file", "n_earlier", "text"
    )
    return complete_df.union(
        _concat_fragments(indexed_df.where(~F.col("is_whole")), keys)
    ).unionByName(non_collections_df, allowMissingColumns=True)


def _read_delimited_text(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Read `text` records delimited by `separator`; `split` and `chunk` order them within a `file`."""
    return spark.read.text(path, lineSep=separator).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("chunk"),
        F.col("value").alias("text"),
    )


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    segments_df = _read_delimited_text(spark, path, json_chunks.SEPARATOR.decode())
    segments_df = segments_df.withColumn("text", F.col("text").cast("binary"))
    build_chunks = partial(json_chunks.gather_chunks, size=CHUNK_BYTES)
    return segments_df.mapInArrow(
        build_chunks, from_arrow_schema(json_chunks.CHUNK_SCHEMA)
    )


def _split_into_fragments(chunks_df: DataFrame) -> DataFrame:
    """Derive each chunk's initial parser state from per-chunk summaries, then split the chunks."""
    effect, depth = F.col("effect"), F.col("depth")
    ends_in_array = F.when(F.array_contains(effect["left_open"], 2 - depth), True).when(
        depth + effect["lowest"] < 2, False
    )
    in_array = F.last(ends_in_array, ignorenulls=True).over(_preceding_chunks_window())
    start_states_df = (
        chunks_df.drop("text")
        .withColumn("in_string", _sum_preceding_chunks("n_quotes") % 2 == 1)
        .withColumn("effect", F.expr("if(in_string, if_in_string, if_plain)"))
        .withColumn("depth", _sum_preceding_chunks("effect.rise"))
        .select(
            "chunk",
            "in_string",
            "depth",
            F.coalesce(in_array, F.lit(False)).alias("in_array"),
        )
    )
    schema = from_arrow_schema(json_chunks.FRAGMENT_SCHEMA)
    return _join_chunk_metadata(chunks_df, start_states_df).mapInArrow(
        json_chunks.cut_chunks, schema
    )


def _join_chunk_metadata(text_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Join per-chunk metadata to the text, using a shuffle hash join to distribute chunks evenly.

    Without the hint, Spark may broadcast highly compressible text to the single task that holds
    the file's metadata.
    """
    return text_df.join(metadata_df.hint("shuffle_hash"), "chunk")


def _preceding_chunks_window() -> WindowSpec:
    file_window = Window.partitionBy("file").orderBy("split", "chunk")
    return file_window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_preceding_chunks(column: str) -> Column:
    return F.coalesce(F.sum(column).over(_preceding_chunks_window()), F.lit(0))


def _concat_fragments(pieces: DataFrame, keys: list[str]) -> DataFrame:
    fragment = F.struct("split", "chunk", F.col("text").cast("string").alias("text"))
    sorted_fragments = F.sort_array(F.collect_list(fragment))
    return pieces.groupBy(*keys).agg(
        F.array_join(sorted_fragments["text"], "").alias("text")
    )


def _validate_feature_sizes(
    pieces: DataFrame, offsets_df: DataFrame, index: Column
) -> None:
    fragment_sizes_df = pieces.select(
        "file", "chunk", "n_begun", F.length("text").alias("n_bytes")
    )
    feature_sizes_df = (
        fragment_sizes_df.join(offsets_df, ["file", "chunk"])
        .groupBy("file", index)
        .sum("n_bytes")
    )
    if oversized := feature_sizes_df.where(
        F.col("sum(n_bytes)") > MAX_FEATURE_BYTES
    ).first():
        file_path, feature_index, n_bytes = oversized
        location = (
            "outside any array of features"
            if feature_index is None
            else f"in feature {feature_index}"
        )
        raise ValueError(
            f"{file_path} has {n_bytes} bytes {location}; the limit is {MAX_FEATURE_BYTES}"
        )
