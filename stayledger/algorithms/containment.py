"""Point-in-box and point-in-polygon spatial joins that broadcast neither side.

Each shape is indexed at the grid level whose cell size is closest to its own extent, so a city
block and a continent both cover at most nine cells. Each point is looked up once per grid level in
use. Geometry is planar, with longitude as x and latitude as y.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.algorithms.joins import skew_join
from stayledger.functions.geo import Point, bounding_box, clamp, segments

# Cell sizes are powers of four in degrees, from about two meters to the whole world.
SMALLEST_SIDE, LARGEST_SIDE = 4.0**-8, 4.0**4
# Number of horizontal bands per polygon cell; a point is joined only to the edges in its band.
LATITUDE_BANDS = 16
_CELL_KEYS = ("_side", "_x", "_y")


def _cell_size_for_extent(width: Column, height: Column) -> Column:
    extent = clamp(F.greatest(width, height), SMALLEST_SIDE, LARGEST_SIDE)
    return F.pow(4.0, F.rint(F.log(4.0, extent)))


def _explode_cell_range(
    low: Column, high: Column, step: Column, limit: float
) -> Column:
    first, last = (F.floor(clamp(bound, -limit, limit) / step) for bound in (low, high))
    return F.explode(F.sequence(first, last))


def _assign_grid_cells(points: DataFrame, shapes: DataFrame, n_bands: int) -> DataFrame:
    cell_sizes = shapes.agg(F.collect_set("_side")).scalar()
    cell_size = F.col("_side")
    return points.withColumn("_side", F.explode(cell_sizes)).withColumns(
        {
            "_x": F.floor(F.col("lon") / cell_size),
            "_y": F.floor(F.col("lat") / (cell_size / n_bands)),
        }
    )


def join_points_to_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each point (`lat`, `lon`) to every box (`sw_*`, `ne_*`) that contains it.

    Bounds are inclusive. Boxes with swapped, null or NaN corners match no points.
    """
    point = Point.named()
    sw = Point.named("sw_")
    ne = Point.named("ne_")
    cell_size = F.col("_side")
    is_valid = (
        (sw.lat <= ne.lat) & (sw.lon <= ne.lon) & ~F.isnan(ne.lat) & ~F.isnan(ne.lon)
    )
    boxes = boxes.filter(is_valid).withColumn(
        "_side", _cell_size_for_extent(ne.lon - sw.lon, ne.lat - sw.lat)
    )
    cells = boxes.withColumn(
        "_x", _explode_cell_range(sw.lon, ne.lon, cell_size, 180.0)
    )
    cells = cells.withColumn("_y", _explode_cell_range(sw.lat, ne.lat, cell_size, 90.0))
    return (
        skew_join(_assign_grid_cells(points, boxes, 1), cells, _CELL_KEYS)
        .filter(point.lat.between(sw.lat, ne.lat) & point.lon.between(sw.lon, ne.lon))
        .drop(*_CELL_KEYS)
    )


def join_points_to_polygons(
    points: DataFrame, shapes: DataFrame, shape_id_col: str
) -> DataFrame:
    """Join each point (`lat`, `lon`) to the `shape_id_col` of every shape that contains it.

    `points` must not contain duplicate rows. `shapes` holds GeoJSON multipolygon coordinates in
    `polygons`. Containment uses ray casting: a point is inside a polygon if it lies on one of its
    rings or its eastward ray crosses the rings an odd number of times; see Hormann and Agathos,
    "The point in polygon problem for arbitrary polygons" (2001). Edges are exploded into rows
    before the join, so even a very detailed shape is processed in parallel.
    """
    min_lon = F.col("min_lon")
    cell_size = F.col("_side")
    polygons = (
        shapes.select(shape_id_col, F.posexplode("polygons").alias("_polygon", "rings"))
        .withColumns(bounding_box(F.flatten("rings")))
        .withColumn(
            "_side",
            _cell_size_for_extent(
                F.col("max_lon") - min_lon, F.col("max_lat") - F.col("min_lat")
            ),
        )
    )

    point = Point.named()
    a = Point.named("_a_")
    b = Point.named("_b_")
    west = F.least(a.lon, b.lon)
    east = F.greatest(a.lon, b.lon)
    south = F.least(a.lat, b.lat)
    north = F.greatest(a.lat, b.lat)
    polygon_cols = [shape_id_col, "_polygon", "_side", "min_lon"]
    endpoint_cols = [
        *Point.at(F.col("start")).aliased("_a_"),
        *Point.at(F.col("end")).aliased("_b_"),
    ]
    edges = (
        polygons.select(*polygon_cols, F.explode("rings").alias("ring"))
        .select(*polygon_cols, F.inline(segments(F.col("ring"))))
        .select(*polygon_cols, *endpoint_cols)
        .withColumn("_x", _explode_cell_range(min_lon, east, cell_size, 180.0))
        .withColumn(
            "_y", _explode_cell_range(south, north, cell_size / LATITUDE_BANDS, 90.0)
        )
        .drop("min_lon")
    )

    cross_product = (b.lon - a.lon) * (point.lat - a.lat) - (b.lat - a.lat) * (
        point.lon - a.lon
    )
    is_on_edge = (cross_product == 0) & (point.lon >= west)
    ray_crosses_edge = ((a.lat > point.lat) != (b.lat > point.lat)) & (
        (cross_product > 0) == (b.lat > a.lat)
    )
    return (
        skew_join(
            _assign_grid_cells(points, polygons, LATITUDE_BANDS), edges, _CELL_KEYS
        )
        .filter(point.lat.between(south, north) & (point.lon <= east))
        .groupBy(*points.columns, shape_id_col, "_polygon")
        .agg(
            (F.bool_or(is_on_edge) | (F.count_if(ray_crosses_edge) % 2 == 1)).alias(
                "_is_inside"
            )
        )
        .filter("_is_inside")
        .select(*points.columns, shape_id_col)
        .distinct()
    )
