"""Exact density-based clustering (DBSCAN) of geographic points.

Following Gan and Tao, "DBSCAN Revisited" (2015), points are assigned to grid cells small enough
that all points in a cell are neighbors. Each cell that is dense on its own is collapsed into a
single graph node, which keeps the number of edges linear in the number of points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayledger.algorithms.components import connected_components
from stayledger.algorithms.grid import CELL_KEYS, Grid
from stayledger.algorithms.joins import skew_join, with_group_totals
from stayledger.algorithms.proximity import sum_weights_within_radius
from stayledger.functions.geo import Point
from stayledger.session import checkpointed


def assign_dbscan_clusters(
    points: DataFrame, id_col: str, radius_m: float, min_neighbors: int
) -> DataFrame:
    """Return `n_neighbors`, `role` and `cluster` for each point (string `id_col`, `lat`, `lon`).

    A cluster's id is the smallest id among its core points. A border point adjacent to several
    clusters is assigned to the one with the smallest id. Noise points have a null cluster.
    """
    coord_cols = ["lat", "lon"]
    locations = (
        points.groupBy(*coord_cols)
        .agg(F.count("*").alias("weight"), F.min(id_col).alias("site"))
        .withColumns(Grid.with_diagonal(radius_m).cell(Point.named()))
    )
    dense_cell_label = F.when(F.sum("weight") >= min_neighbors, F.min("site")).alias(
        "dense_cell"
    )
    sites = checkpointed(
        with_group_totals(locations, CELL_KEYS, dense_cell_label).select(
            *coord_cols, "weight", F.coalesce("dense_cell", "site").alias("site")
        )
    )

    # Fan-out is bounded: a location's radius covers a fixed number of cells, each with fewer than
    # `min_neighbors` labels.
    neighbors = sum_weights_within_radius(
        sites.select(*coord_cols, F.col("site").alias("home")), sites, radius_m
    )
    neighbors = checkpointed(
        neighbors.withColumn(
            "n_neighbors", F.sum("weight").over(Window.partitionBy(*coord_cols))
        )
    )
    is_core = F.col("n_neighbors") >= min_neighbors
    core_sites = (
        neighbors.filter(is_core).select(F.col("home").alias("site")).distinct()
    )
    edges = (
        neighbors.filter(is_core)
        .select("site", "home")
        .distinct()
        .join(core_sites, "site")
    )
    components = connected_components(edges).withColumnRenamed("node", "site")
    clusters = core_sites.join(components, "site", "left").select(
        "site", F.coalesce("component", "site").alias("cluster")
    )

    assignments = (
        skew_join(neighbors, clusters, ["site"], "left")
        .groupBy(*coord_cols, "n_neighbors")
        .agg(F.min("cluster").alias("cluster"))
    )
    role = (
        F.when(is_core, "core")
        .when(F.col("cluster").isNotNull(), "border")
        .otherwise("noise")
    )
    clustered = skew_join(points, assignments, coord_cols)
    return clustered.select(id_col, "n_neighbors", role.alias("role"), "cluster")
