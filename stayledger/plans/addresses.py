"""Jobs that support manual lookup and review of listing addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.algorithms.joins import skew_join
from stayledger.algorithms.proximity import nearest_within, to_whole_millimeters
from stayledger.algorithms.ranking import last_per_key, with_row_number, top_k_per_key
from stayledger.functions.addresses import (
    ASSESSOR_ADDRESS_KEYS,
    has_street_address,
    has_coordinates,
    street_key,
)
from stayledger.functions.geo import Point, distance_m
from stayledger.operators import registry, streets
from stayledger.plans.datasets import Datasets
from stayledger.sources.inputs import Source

# Search results obfuscate coordinates by up to about 170 m.
SEARCH_RADIUS_M = 200.0
# Wildcard host id. It cannot collide with a real id, because blank cells are loaded as null.
ANY_HOST = ""


def multi_listing_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Report addresses that have multiple listings, with their ids as a comma-separated string.

    Street names are matched case-insensitively. `listing_ids` grows with the number of listings;
    `listing_owners` has the same information with one row per listing.
    """
    return (
        Datasets(spark, source)
        .stored.filter(has_street_address())
        .withColumn("street_name", street_key())
        .groupBy("city", "street_number", "street_name")
        .agg(
            F.count("*").alias("n_listings"),
            F.count_distinct("host_id").alias("n_hosts"),
            F.count_if(F.col("room_type") == "entire_home").alias("n_entire_homes"),
            F.array_join(F.sort_array(F.collect_list("listing_id")), ",").alias(
                "listing_ids"
            ),
        )
        .filter(F.col("n_listings") > 1)
    )


def nearest_street(
    spark: SparkSession, source: Source, *, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Find the nearest street in range for each located listing with no street number, or nulls."""
    data = Datasets(spark, source)
    unaddressed = data.located.filter(F.col("street_number").isNull()).select(
        "listing_id", "lat", "lon"
    )
    return streets.find_nearest_streets(unaddressed, data.streets, radius_m).select(
        "listing_id", *streets.FEATURE_KEY, "street_name", "distance_m"
    )


def address_candidates(
    spark: SparkSession,
    source: Source,
    *,
    radius_m: float = SEARCH_RADIUS_M,
    top: int = 3,
) -> DataFrame:
    """Suggest the city's nearest known rental addresses for each listing without a street number.

    Addresses where the same host has a listing rank first. Each listing therefore needs two top-k
    searches, one over its host's addresses and one over all addresses, whose results are merged.
    """
    located = Datasets(spark, source).located
    host_keys = F.explode(F.array_compact(F.array(F.lit(ANY_HOST), "host_id"))).alias(
        "host_id"
    )
    query_points = located.filter(F.col("street_number").isNull()).select(
        "listing_id", "city", "lat", "lon", host_keys
    )
    host_addresses = located.filter(has_street_address()).select(
        "city", "street_number", street_key(), host_keys
    )
    sites = skew_join(
        host_addresses.distinct(),
        registry.get_address_points(located),
        ASSESSOR_ADDRESS_KEYS,
    )
    sites = sites.withColumn("site", F.struct("street_key", "street_number"))

    candidates = (
        nearest_within(query_points, sites, radius_m, top, ["city", "host_id"])
        .groupBy("listing_id", "site", "distance_m")
        .agg(F.bool_or(F.col("host_id") != ANY_HOST).alias("same_host"))
    )
    order = [F.desc("same_host"), to_whole_millimeters("distance_m"), "site"]
    return top_k_per_key(
        candidates, ["listing_id"], order, top, "candidate_rank"
    ).select(
        "listing_id",
        "candidate_rank",
        "site.street_number",
        F.col("site.street_key").alias("street_name"),
        "distance_m",
        "same_host",
    )


def coordinate_offsets(
    spark: SparkSession, source: Source, *, suspect_m: float = 300.0
) -> DataFrame:
    """Compare each addressed listing's stored coordinates with its latest crawled coordinates.

    Identical coordinates were never manually corrected. An offset above `suspect_m` is too large
    to be explained by obfuscation, and suggests a wrong address or a mistyped coordinate.
    """
    data = Datasets(spark, source)
    stored = Point.named()
    crawled = Point.named("shown_")
    positions = data.snapshots("lat", "lon").filter(has_coordinates())
    positions = positions.select("listing_id", "run_date", *stored.aliased("shown_"))
    verdict = (
        F.when((stored.lat == crawled.lat) & (stored.lon == crawled.lon), "uncorrected")
        .when(F.col("offset_m") > suspect_m, "suspect")
        .otherwise("plausible")
    )
    return (
        data.located.filter(has_street_address())
        .join(last_per_key(positions, ["listing_id"], ["run_date"]), "listing_id")
        .withColumn("offset_m", distance_m(stored, crawled))
        .select("listing_id", "city", "run_date", "offset_m", verdict.alias("verdict"))
    )


def address_review_sample(
    spark: SparkSession, source: Source, *, seed: int = 0, one_in: int = 10
) -> DataFrame:
    """Draw a fair, repeatable sample of each city's listings without a street number.

    Exactly one in `one_in` is drawn, and at least one per city. Listings are put in the order of a
    seeded hash of their id, so row order and partitioning play no part.
    """
    unaddressed = Datasets(spark, source).stored.filter(F.col("street_number").isNull())
    hashed = unaddressed.select(
        "listing_id", "city", F.xxhash64(F.lit(seed), "listing_id").alias("lot")
    )
    sample_size = F.ceil(F.col("n_population") / one_in)
    return (
        with_row_number(
            hashed, ["city"], ["lot", "listing_id"], "place", size="n_population"
        )
        .filter(F.col("place") <= sample_size)
        .select("listing_id", "city", "n_population")
        .withColumn("weight", F.col("n_population") / sample_size)
    )
