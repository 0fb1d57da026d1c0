"""Detect near-duplicate listing titles and properties relisted under a new ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.algorithms.components import connected_components
from stayledger.algorithms.grid import CELL_KEYS, Grid
from stayledger.algorithms.joins import skew_join, with_group_totals
from stayledger.algorithms.proximity import sum_weights_within_radius
from stayledger.algorithms.similarity import (
    jaccard_similarity,
    build_similarity_groups,
    find_similar_pairs,
)
from stayledger.functions.addresses import has_street_address, has_coordinates
from stayledger.functions.geo import Point
from stayledger.functions.text import word_set
from stayledger.plans.datasets import Datasets
from stayledger.session import checkpointed
from stayledger.sources.inputs import Source

# Shorter titles are too generic to identify a property.
MIN_WORDS = 4


def _tokenize_and_filter_titles(listings: DataFrame) -> DataFrame:
    return listings.withColumn("words", word_set("title")).filter(
        F.size("words") >= MIN_WORDS
    )


def approx_similar_titles(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of titles with a Jaccard similarity of at least 0.8, across all cities.

    Titles are deduplicated by word set, and `wording` is the smallest listing ID with that set.
    Despite the function's name, the search is exact: no pair is missed.
    """
    distinct_titles = checkpointed(
        _tokenize_and_filter_titles(Datasets(spark, source).merged)
        .groupBy("words")
        .agg(F.min("listing_id").alias("wording"), F.count("*").alias("n_listings"))
    )
    pairs = find_similar_pairs(distinct_titles)
    for side in "ab":
        side_titles = distinct_titles.toDF(
            *(f"{name}_{side}" for name in distinct_titles.columns)
        )
        pairs = skew_join(pairs, side_titles, [f"wording_{side}"])
    similarity = jaccard_similarity("words_a", "words_b").alias("similarity")
    return pairs.select(
        "wording_a", "wording_b", similarity, "n_listings_a", "n_listings_b"
    )


def relisting_groups(
    spark: SparkSession, source: Source, *, radius_m: float = 400.0
) -> DataFrame:
    """Group the listing IDs of the same property so that they can share a known address.

    Listings in the same city are linked if their titles have a Jaccard similarity of at least 0.8
    and they are within `radius_m` of each other. `group_id` is the group's smallest listing ID, and
    `address_source_id` is the smallest one with an address. Unlinked listings are excluded.
    """
    listings = checkpointed(
        _tokenize_and_filter_titles(
            Datasets(spark, source).merged.filter(has_coordinates())
        ).select(
            "listing_id",
            "city",
            "lat",
            "lon",
            "words",
            F.md5(F.array_join("words", " ")).alias("wording"),
            F.md5(F.to_json(F.struct("city", "words", "lat", "lon"))).alias("node"),
            F.when(has_street_address(), F.col("listing_id")).alias("addressed_id"),
        )
    )
    components = connected_components(_build_relisting_edges(listings, radius_m))
    members = skew_join(listings, components, ["node"], "left").select(
        "listing_id", "addressed_id", F.coalesce("component", "node").alias("component")
    )
    grouped = with_group_totals(
        members,
        ["component"],
        F.min("listing_id").alias("group_id"),
        F.count("*").alias("n_listings"),
        F.min("addressed_id").alias("address_source_id"),
    )
    return grouped.filter(F.col("n_listings") > 1).drop("component", "addressed_id")


def _build_relisting_edges(listings: DataFrame, radius_m: float) -> DataFrame:
    """Build a sparse edge list that connects all similar listings within `radius_m`.

    Exact duplicates share one `node`. The anchors (`is_host`) of a similarity group (`meeting`)
    in the same grid cell are all similar and within range of each other, so a member near any of
    them only needs an edge to the one with the smallest node ID (`site`).
    """
    title_keys = ["city", "wording"]
    group_keys = ["city", "meeting"]
    nodes = listings.select(*title_keys, "node", "lat", "lon").distinct()

    # Most titles have no match, so drop singleton groups before the spatial join.
    similar_titles = build_similarity_groups(
        listings.select(*title_keys, "words").distinct(), ["city"]
    )
    has_matches = (F.bool_or("is_host") & (F.count("*") > 1)).alias("is_lively")
    similar_titles = with_group_totals(similar_titles, ["meeting"], has_matches).filter(
        "is_lively"
    )
    duplicate_titles = nodes.groupBy(*title_keys).count().filter(F.col("count") > 1)
    memberships = similar_titles.select(*title_keys, "meeting", "is_host").union(
        duplicate_titles.select(
            *title_keys, F.col("wording").cast("binary"), F.lit(True)
        )
    )
    members = checkpointed(skew_join(nodes, memberships, title_keys))

    anchors = members.filter("is_host").withColumns(
        Grid.with_diagonal(radius_m).cell(Point.named())
    )
    sites = with_group_totals(
        anchors, [*group_keys, *CELL_KEYS], F.min("node").alias("site")
    )
    probes = members.select(*group_keys, "node", "lat", "lon")
    matches = sum_weights_within_radius(
        probes, sites.withColumn("weight", F.lit(1)), radius_m, group_keys
    )
    return matches.select("node", "site")
