"""Parsing and validating GeoJSON boundaries and street layers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.barriers import with_pushdown_barrier
from stayledger.functions.documents import STRICT_JSON_OPTIONS, parse_large_json_object
from stayledger.functions.text import blank_to_null

# Coordinates are first parsed as a variant, because their nesting depends on the geometry type.
GEOMETRY_SCHEMA = "type: string, coordinates: variant"
LAYER_SCHEMA = f"""type: string, features: array<struct<
    properties: struct<name: string>, geometry: struct<{GEOMETRY_SCHEMA}>>>"""
# Array nesting depth of the coordinates in the multi-part form of each geometry type.
NESTING_DEPTHS = {"Point": 2, "LineString": 3, "Polygon": 4}


def parts(geometry: Column, kind: str) -> Column:
    """Return the coordinates of a `kind` or `Multi<kind>` geometry, normalized to multi-part form.

    The result is null for any other type, or if the coordinates are not arrays of numbers.
    """
    coordinates = F.to_json(geometry["coordinates"])
    multipart_json = F.when(geometry["type"] == f"Multi{kind}", coordinates).when(
        geometry["type"] == kind, F.concat(F.lit("["), coordinates, F.lit("]"))
    )
    return F.from_json(
        multipart_json,
        "array<" * NESTING_DEPTHS[kind] + "double" + ">" * NESTING_DEPTHS[kind],
        STRICT_JSON_OPTIONS,
    )


def _make_array_validator(
    min_size: int, is_valid: Callable[[Column], Column]
) -> Callable[[Column], Column]:
    """Build a predicate for arrays of at least `min_size` elements that all satisfy `is_valid`."""
    return (
        lambda items: items.isNotNull()
        & (F.size(items) >= min_size)
        & F.forall(items, is_valid)
    )


def _is_position(numbers: Column) -> Column:
    return _make_array_validator(2, lambda number: number.isNotNull())(numbers)


def _is_ring(positions: Column) -> Column:
    first = F.get(positions, 0)
    last = F.try_element_at(positions, F.lit(-1))
    return _make_array_validator(4, _is_position)(positions) & (
        F.slice(first, 1, 2) == F.slice(last, 1, 2)
    )


def _valid_parts_or_null(is_valid: Callable[[Column], Column]) -> Column:
    """Return the `parts` column if it is non-empty and every part satisfies `is_valid`, else null."""
    return F.when(_make_array_validator(1, is_valid)(F.col("parts")), F.col("parts"))


def parse_boundaries(boundaries: DataFrame) -> DataFrame:
    """Add `is_valid` and, for valid shapes, multipolygon coordinates as `polygons`.

    A valid shape is a Polygon or MultiPolygon in which every polygon has a ring, and every ring is
    closed and has at least four positions. Only invalid shapes keep their `geojson`.
    """
    geometry = parse_large_json_object("geojson", GEOMETRY_SCHEMA, "boundary_id")
    return (
        boundaries.withColumn("geometry", geometry)
        .withColumn("parts", parts(F.col("geometry"), "Polygon"))
        .select(
            "*",
            with_pushdown_barrier(
                polygons=_valid_parts_or_null(_make_array_validator(1, _is_ring))
            ),
        )
        .withColumn("is_valid", F.col("polygons").isNotNull())
        .withColumn("geojson", F.when(~F.col("is_valid"), F.col("geojson")))
        .drop("geometry", "parts")
    )


def get_valid_boundaries(parsed: DataFrame) -> DataFrame:
    """Return the valid shapes from the output of `parse_boundaries`."""
    return parsed.filter("is_valid").drop("is_valid", "geojson")


def get_invalid_boundaries(parsed: DataFrame) -> DataFrame:
    """Return the invalid shapes from the output of `parse_boundaries`, in their raw form."""
    return parsed.filter(~F.col("is_valid")).drop("is_valid", "polygons")


def parse_street_layers(layers: DataFrame) -> DataFrame:
    """Explode layers into one row per feature, plus one row per unparseable layer.

    Each row of `layers` is a whole layer or, if `first_feature` is set, a chunk starting at that
    index. `problem` is `unreadable_layer`, `unreadable_feature`, `not_a_line` or null. Rows with a
    problem have the offending text in `geojson`; the others have their `geometry_type` and their
    coordinates as `lines`.
    """
    collection = F.col("collection")
    feature = F.col("feature")
    offset = F.col("first_feature")
    features = F.when(collection["type"] == "FeatureCollection", collection["features"])
    parse_error = F.when(offset.isNull(), "unreadable_layer").otherwise(
        "unreadable_feature"
    )
    problem = F.when(~F.col("is_readable"), parse_error).when(
        F.col("lines").isNull(), "not_a_line"
    )
    return (
        layers.withColumn(
            "collection", parse_large_json_object("geojson", LAYER_SCHEMA, "layer_id")
        )
        .select(
            "layer_id",
            "city",
            offset,
            features.alias("features"),
            features.isNotNull().alias("is_readable"),
            F.when(features.isNull(), F.col("geojson")).alias("geojson"),
        )
        .select("*", F.posexplode_outer("features").alias("feature_idx", "feature"))
        .filter(F.col("feature_idx").isNotNull() | ~F.col("is_readable"))
        .withColumn("parts", parts(feature["geometry"], "LineString"))
        .select(
            "*",
            with_pushdown_barrier(
                lines=_valid_parts_or_null(_make_array_validator(2, _is_position))
            ),
        )
        .select(
            "layer_id",
            F.coalesce(offset + F.col("feature_idx"), offset, "feature_idx").alias(
                "feature_idx"
            ),
            "city",
            blank_to_null(feature["properties"]["name"]).alias("street_name"),
            feature["geometry"]["type"].alias("geometry_type"),
            "lines",
            problem.alias("problem"),
            F.when(
                problem.isNotNull(), F.coalesce("geojson", F.to_json(feature))
            ).alias("geojson"),
        )
    )


def streets(parsed: DataFrame) -> DataFrame:
    """Return the valid features from the output of `parse_street_layers`."""
    return parsed.filter(F.col("problem").isNull()).drop("problem", "geojson")


def get_skipped_streets(parsed: DataFrame) -> DataFrame:
    """Return the unparseable layers and invalid features from the output of `parse_street_layers`."""
    return parsed.filter(F.col("problem").isNotNull()).drop("lines")
