"""Exact radius and k-nearest-neighbor searches that avoid all-pairs comparison in dense areas.

*Probes* are the query points and *sites* are the points being searched; both have `lat` and `lon`.
Rows match only if their `scope_cols` are equal. In sparse areas, probes are matched to individual
sites through a grid join. A dense cell is instead summarized by the bounding circle of its sites.
The search descends recursively into the cell's subcells only for probes that the bounding circle
leaves unresolved.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.algorithms.grid import CELL_KEYS, DEGREES_PER_METER, SAFETY_FACTOR, Grid
from stayledger.algorithms.joins import skew_join
from stayledger.algorithms.ranking import top_k_per_key
from stayledger.functions.geo import Point, distance_m
from stayledger.session import checkpointed

# A cell with more sites than this is dense, and is split into subcells a third of its size.
DENSE_CELL_THRESHOLD = 48
SUBDIVISION_FACTOR = 3
# Distances are ranked at millimeter precision, and cells are not subdivided below that size.
MILLIMETER = 0.001


def sum_weights_within_radius(
    probes: DataFrame, sites: DataFrame, radius_m: float, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum the `weight` of the sites within `radius_m`, per probe and `site` label.

    `site` is a string. Only sites with the same label are summarized together, so callers should
    give all sites in a dense area the same label. `probes` must not contain duplicate rows.
    """

    def mark_fully_contained(candidates: DataFrame) -> DataFrame:
        return candidates.withColumn(
            "_settled", F.col("distance_m") + F.col("_spread") <= radius_m
        )

    matches = _search_grid_levels(
        probes,
        sites.withColumn("_path", F.col("site")),
        radius_m,
        scope_cols,
        mark_fully_contained,
    )
    return matches.groupBy(*probes.columns, "site").agg(F.sum("weight").alias("weight"))


def nearest_within(
    probes: DataFrame,
    sites: DataFrame,
    radius_m: float,
    k: int,
    scope_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each probe's `k` nearest sites within `radius_m`, as `site` and `distance_m`.

    Distances are compared at millimeter precision and ties are broken by `site`, which may be of
    any sortable type. `probes` must not contain duplicate rows.
    """

    def tighten_search_radius(candidates: DataFrame) -> DataFrame:
        # A dense cell with at least k sites gives an upper bound on the k-th nearest distance.
        upper_bound = F.when(
            F.col("weight") >= k, F.col("distance_m") + F.col("_spread") + MILLIMETER
        )
        min_upper_bound = F.min(upper_bound).over(Window.partitionBy(*probes.columns))
        return candidates.withColumns(
            {"_reach": F.least("_reach", min_upper_bound), "_settled": F.lit(False)}
        )

    candidate_sites = top_k_per_key(
        sites, [*scope_cols, "lat", "lon"], ["site"], k
    ).withColumns({"weight": F.lit(1), "_path": F.lit("")})
    matches = _search_grid_levels(
        probes, candidate_sites, radius_m, scope_cols, tighten_search_radius
    )
    nearest = top_k_per_key(
        matches, probes.columns, [to_whole_millimeters("distance_m"), "site"], k
    )
    return nearest.select(*probes.columns, "site", "distance_m")


def to_whole_millimeters(meters: Column | str) -> Column:
    """Round a distance in meters to the millimeter precision used for ranking."""
    return F.round(meters, 3)


def _search_grid_levels(
    probes: DataFrame,
    sites: DataFrame,
    radius_m: float,
    scope_cols: Sequence[str],
    evaluate_dense_cells: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Match probes to individual sites within their `_reach` radius and to resolved dense cells.

    `evaluate_dense_cells` sets `_settled` on the probe-cell pairs that need no further subdivision.
    `_path` identifies the parent cell of a site or dense cell at the previous grid level.
    """
    probe = Point.named()
    center = Point.named("_center_")
    probe_cols = probes.columns
    output_cols = [*probe_cols, "site", "weight", "distance_m"]
    outer_grid = Grid(2 * radius_m)

    def join_within_radius(
        queries: DataFrame, targets: DataFrame, is_dense: bool = False
    ) -> DataFrame:
        if "_path" in queries.columns:
            pairs = skew_join(queries, targets, [*scope_cols, "_path"])
        elif is_dense:
            cells = outer_grid.cells_near(
                targets, center, center, radius_m + F.col("_spread")
            )
            pairs = skew_join(
                queries.withColumns(outer_grid.cell(probe)),
                cells,
                [*scope_cols, *CELL_KEYS],
            )
        else:
            # Individual sites usually outnumber the probes, so explode the probe side.
            cells = outer_grid.cells_near(queries, probe, probe, F.lit(float(radius_m)))
            pairs = skew_join(
                cells,
                targets.withColumns(outer_grid.cell(center)),
                [*scope_cols, *CELL_KEYS],
            )
        pairs = pairs.withColumn("distance_m", distance_m(probe, center))
        return pairs.filter(F.col("distance_m") - F.col("_spread") <= F.col("_reach"))

    active_probes = probes.withColumn("_reach", F.lit(float(radius_m)))
    sites = sites.select(
        *scope_cols,
        "site",
        "weight",
        "_path",
        *probe.aliased("_center_"),
        F.lit(0.0).alias("_spread"),
    )
    match_dfs = []
    grid = Grid.with_diagonal(radius_m)
    while grid.size_m > MILLIMETER:
        sites = checkpointed(
            sites.withColumn(
                "_cell", F.concat_ws("/", "_path", *grid.cell(center).values())
            )
        )
        dense_cells = _summarize_dense_cells(sites, scope_cols)
        if dense_cells.isEmpty():
            break
        dense_cells = checkpointed(dense_cells)
        dense_cell_keys = dense_cells.select(*scope_cols, "_cell")
        sparse_sites = skew_join(
            sites, dense_cell_keys, dense_cell_keys.columns, "left_anti"
        )
        dense_matches = checkpointed(
            evaluate_dense_cells(
                join_within_radius(active_probes, dense_cells, is_dense=True)
            )
        )
        match_dfs += [
            join_within_radius(active_probes, sparse_sites),
            dense_matches.filter("_settled"),
        ]

        is_unresolved = ~F.col("_settled") & (
            F.col("distance_m") - F.col("_spread") <= F.col("_reach")
        )
        active_probes = dense_matches.filter(is_unresolved).select(
            *probe_cols, "_reach", F.col("_cell").alias("_path")
        )
        sites = skew_join(sites, dense_cell_keys, dense_cell_keys.columns, "left_semi")
        sites = sites.withColumn("_path", F.col("_cell"))
        grid = Grid(grid.size_m / SUBDIVISION_FACTOR)
    match_dfs.append(join_within_radius(active_probes, sites))
    return reduce(
        DataFrame.unionByName, (pairs.select(*output_cols) for pairs in match_dfs)
    )


def _summarize_dense_cells(sites: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Return each dense cell's total weight and bounding circle (center and radius `_spread`)."""
    lat, lon = Point.named("_center_")
    center = Point((F.min(lat) + F.max(lat)) / 2, (F.min(lon) + F.max(lon)) / 2)
    width = (F.max(lon) - F.min(lon)) * F.cos(F.radians(F.min(F.abs(lat))))
    half_diagonal = F.hypot(F.max(lat) - F.min(lat), width) / (2 * DEGREES_PER_METER)
    return (
        sites.groupBy(*scope_cols, "_path", "_cell")
        .agg(
            F.count("*").alias("_n_sites"),
            F.min("site").alias("site"),
            F.sum("weight").alias("weight"),
            *center.aliased("_center_"),
            (half_diagonal * SAFETY_FACTOR).alias("_spread"),
        )
        .filter(F.col("_n_sites") > DENSE_CELL_THRESHOLD)
    )
