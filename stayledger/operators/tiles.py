"""Splitting search bounding boxes into the tiles that a crawl requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.algorithms.containment import join_points_to_boxes
from stayledger.algorithms.joins import skew_join
from stayledger.functions.geo import Point

BBOX_COLUMNS = ("ne_lat", "ne_lon", "sw_lat", "sw_lon")
DEFAULT_TILES_PER_SIDE = 2
PAGE_SIZE = 18


def build_tile_grid(areas: DataFrame, n: int = DEFAULT_TILES_PER_SIDE) -> DataFrame:
    """Split each box into `n` x `n` equal tiles, numbered westward and then southward from 0."""
    if n < 1:
        raise ValueError(f"A box needs at least one tile per side, not {n}")
    ne, sw = Point.named("ne_"), Point.named("sw_")
    lat_step = F.abs(ne.lat - sw.lat) / n
    lon_step = F.abs(ne.lon - sw.lon) / n
    tile_idx = F.col("tile_idx")
    tile_ne = Point(
        ne.lat - lat_step * F.floor(tile_idx / n), ne.lon - lon_step * (tile_idx % n)
    )
    return areas.withColumn(
        "tile_idx", F.explode(F.sequence(F.lit(0), F.lit(n * n - 1)))
    ).select(
        "area_id",
        "tile_idx",
        "city",
        lat_step.alias("lat_step"),
        lon_step.alias("lon_step"),
        *tile_ne.aliased("ne_"),
        *Point(tile_ne.lat - lat_step, tile_ne.lon - lon_step).aliased("sw_"),
    )


def _tile_center(tile: Column) -> Point:
    return Point(
        (tile["ne_lat"] + tile["sw_lat"]) / 2, (tile["ne_lon"] + tile["sw_lon"]) / 2
    )


def _quadrant(tile: Column, is_south: Column, is_west: Column) -> Column:
    """Return a quadrant of `tile`, with its index appended to the path: 0 NE, 1 NW, 2 SE, 3 SW."""
    center = _tile_center(tile)
    quadrant_idx = is_south.cast("int") * 2 + is_west.cast("int")
    return F.struct(
        F.concat(tile["path"], quadrant_idx.cast("string")).alias("path"),
        F.when(is_south, center.lat).otherwise(tile["ne_lat"]).alias("ne_lat"),
        F.when(is_west, center.lon).otherwise(tile["ne_lon"]).alias("ne_lon"),
        F.when(is_south, tile["sw_lat"]).otherwise(center.lat).alias("sw_lat"),
        F.when(is_west, tile["sw_lon"]).otherwise(center.lon).alias("sw_lon"),
    )


def _root_tile() -> Column:
    return F.struct(F.lit("").alias("path"), *BBOX_COLUMNS)


def _count_points_per_quadrant(
    boxes: DataFrame, points: DataFrame, max_depth: int
) -> DataFrame:
    """Count the points in each quadrant of every box and of every non-empty descendant tile."""

    def descend_to_point(tile: Column, _: Column) -> Column:
        center = _tile_center(tile)
        return _quadrant(tile, F.col("lat") < center.lat, F.col("lon") < center.lon)

    depths = F.sequence(F.lit(0), F.lit(max_depth - 1))
    depth = F.col("depth")
    path_steps = (
        join_points_to_boxes(points.groupBy("lat", "lon").count(), boxes)
        .withColumn("path", F.aggregate(depths, _root_tile(), descend_to_point)["path"])
        .withColumn("depth", F.explode(depths))
        .select(
            "area_id",
            F.left("path", depth).alias("parent"),
            F.substr("path", depth + 1, F.lit(1)).alias("quarter"),
            "count",
        )
    )
    root_tiles = boxes.select("area_id", F.lit("").alias("parent"))
    quadrant_counts = [
        F.sum(F.when(F.col("quarter") == n, F.col("count")).otherwise(0))
        for n in "0123"
    ]
    return (
        path_steps.unionByName(root_tiles, allowMissingColumns=True)
        .groupBy("area_id", "parent")
        .agg(
            F.sum("count").alias("n_in_parent"),
            F.array(*quadrant_counts).alias("per_quarter"),
        )
    )


def build_adaptive_tiles(
    areas: DataFrame, points: DataFrame, capacity: int, max_depth: int
) -> DataFrame:
    """Build a quadtree per box, splitting tiles with over `capacity` points down to `max_depth`.

    Every box is split at least once. No iteration over depths is needed: each point is counted in
    every tile on its path to the deepest level. The parent of an over-capacity tile is also over
    capacity, so the leaves are exactly the quadrants of split tiles that are not split themselves.
    """
    if max_depth < 1:
        raise ValueError(f"Every box is split once, so the depth cannot be {max_depth}")
    boxes = areas.select("area_id", *BBOX_COLUMNS)
    depth = F.col("depth")
    n_listings = F.col("n_listings")
    leaf_tiles = (
        _count_points_per_quadrant(boxes, points, max_depth)
        .filter((F.col("parent") == "") | (F.col("n_in_parent") > capacity))
        .select(
            "area_id",
            "parent",
            F.posexplode("per_quarter").alias("quarter", "n_listings"),
        )
        .withColumn("tile_path", F.concat("parent", F.col("quarter").cast("string")))
        .withColumn("depth", F.length("tile_path"))
        .filter((n_listings <= capacity) | (depth == max_depth))
    )

    def descend_to_quadrant(tile: Column, quadrant_idx: Column) -> Column:
        return _quadrant(tile, quadrant_idx.isin("2", "3"), quadrant_idx.isin("1", "3"))

    return (
        skew_join(leaf_tiles, boxes, ["area_id"])
        .withColumn(
            "tile",
            F.aggregate(F.split("tile_path", ""), _root_tile(), descend_to_quadrant),
        )
        .select(
            "area_id",
            "tile_path",
            depth,
            *(f"tile.{name}" for name in BBOX_COLUMNS),
            n_listings,
        )
    )
