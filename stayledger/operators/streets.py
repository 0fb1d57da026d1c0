"""Matching points to the nearest street center lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayledger.algorithms.grid import CELL_KEYS, Grid
from stayledger.algorithms.joins import skew_join
from stayledger.algorithms.ranking import first_per_key
from stayledger.functions.geo import Point, distance_to_segment_m, segments

FEATURE_KEY = ("layer_id", "feature_idx")
SEGMENT_COLUMNS = ("start_lat", "start_lon", "end_lat", "end_lon")
# Streets that meet at an intersection are equidistant from it, up to floating-point error.
TIE_TOLERANCE_M = 0.000001


def explode_street_segments(streets: DataFrame) -> DataFrame:
    """Explode each street feature into one row per line segment."""
    feature_columns = [*FEATURE_KEY, "city", "street_name"]
    start = Point.at(F.col("start"))
    end = Point.at(F.col("end"))
    return (
        streets.select(*feature_columns, F.explode("lines").alias("line"))
        .select(*feature_columns, F.inline(segments(F.col("line"))))
        .select(*feature_columns, *start.aliased("start_"), *end.aliased("end_"))
    )


def find_nearest_streets(
    points: DataFrame, streets: DataFrame, radius_m: float
) -> DataFrame:
    """Add to each point the nearest street feature within `radius_m` and its `distance_m`, or nulls.

    Points and segments are deduplicated before they are joined on grid cells.
    Ties are broken by layer id, then feature index.
    """
    point = Point.named()
    start = Point.named("start_")
    end = Point.named("end_")
    grid = Grid(radius_m)
    unique_segments = first_per_key(
        explode_street_segments(streets).drop("city"), SEGMENT_COLUMNS, FEATURE_KEY
    )
    unique_points = points.select("lat", "lon").distinct().withColumns(grid.cell(point))
    candidates = (
        skew_join(
            unique_points,
            grid.cells_near(unique_segments, start, end, F.lit(radius_m)),
            CELL_KEYS,
        )
        .groupBy("lat", "lon", *FEATURE_KEY, "street_name")
        .agg(F.min(distance_to_segment_m(point, start, end)).alias("distance_m"))
        .filter(F.col("distance_m") <= radius_m)
    )
    min_distance = F.min("distance_m").over(Window.partitionBy("lat", "lon"))
    tied = candidates.withColumn(
        "is_tied", F.col("distance_m") <= min_distance + TIE_TOLERANCE_M
    ).filter("is_tied")
    nearest = first_per_key(tied.drop("is_tied"), ["lat", "lon"], FEATURE_KEY)
    return skew_join(points, nearest, ["lat", "lon"], "left")
