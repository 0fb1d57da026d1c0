"""Address inference for listings that do not disclose their street number."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.algorithms.containment import join_points_to_polygons
from stayledger.algorithms.joins import prefilter_by_bloom_filter, skew_join
from stayledger.algorithms.proximity import nearest_within
from stayledger.algorithms.ranking import first_per_key, last_per_key, top_k_per_key
from stayledger.functions.addresses import (
    has_street_address,
    has_coordinates,
    normalize_text,
    tidy_street_name,
)
from stayledger.functions.barriers import with_pushdown_barrier
from stayledger.functions.geo import Point, distance_m, valid_latitude, valid_longitude
from stayledger.functions.parties import normalize_owner_text, parties
from stayledger.functions.text import blank_to_null, first_word, lookup_value
from stayledger.operators import hosts, pages, permits, registry, sales
from stayledger.operators.geocoding import geocode
from stayledger.plans.datasets import Datasets
from stayledger.session import checkpointed, ensure_parallelism
from stayledger.sources.inputs import Source
from stayledger.sources.outputs import Output

# Join key for addresses from different sources, which are normalized before comparison.
ADDRESS_KEY = ("city", "street", "street_number")
# Odds of an address relative to its neighbors if the listing's host already has a rental there, if
# an owner has the host's given name, or if it has a permit that no known listing uses.
EVIDENCE_ODDS = {"same_host": 500.0, "owner_name": 300.0, "nearby": 1.0}
UNUSED_PERMIT_ODDS = 15.0
# The score at which a candidate with no runner-up has a confidence of 0.5.
EVEN_ODDS_SCORE = 10.0
# Standard deviation and search radius, covering location obfuscation (up to about 170 m) and
# geocoding error.
SCATTER_M, RADIUS_M = 100.0, 250.0
# A surveyed point further than this from the street-based estimate is discarded as an error.
MAX_SURVEY_ERROR_M = 1000.0


def parcel_positions(spark: SparkSession, source: Source) -> DataFrame:
    """Geocode every parcel address from the parcel map or from its street's center line.

    `placed_by` is `survey` for the latest plausible point of a parcel at the address, and `street`
    for an estimate from the house number, calibrated on the stored listings with a known address.
    If neither is available, `placed_by` and the coordinates are null.
    """
    geocoded = _geocode_parcels(Datasets(spark, source)).withColumnRenamed(
        "street", "street_name"
    )
    return geocoded.select(
        "city", "street_number", "street_name", "lat", "lon", "placed_by"
    )


def neighborhood_conversion_rates(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cutoff: date = sales.DEFAULT_CUTOFF,
) -> DataFrame:
    """Estimate what share of each neighborhood's parcels sold since `cutoff` are rentals now.

    Deeds have no coordinates, so all of them, rentals included, are geocoded as in
    `parcel_positions`. Sales that cannot be geocoded form one row per city with a null
    `boundary_id`. The rate is null if there are no sales. Writes `sales_placement` with each city's
    `n_placed` and `n_unplaced`, which sum to its total number of latest sales.
    """
    data = Datasets(spark, source)
    neighborhoods = data.boundaries("neighborhood")
    latest_sales = sales.latest_sales(data.sales, cutoff)
    address_sales = checkpointed(
        _normalize_address(
            sales.with_rental_flag(
                latest_sales, registry.get_rental_addresses(data.stored)
            )
        )
        .groupBy(*ADDRESS_KEY)
        .agg(F.count("*").alias("n_sold"), F.count_if("is_rental").alias("n_rentals"))
        .join(_geocode_parcels(data), list(ADDRESS_KEY), "left")
    )
    n_placed = F.sum(F.when(has_coordinates(), F.col("n_sold")).otherwise(0))
    coverage_aggs = [
        n_placed.alias("n_placed"),
        (F.sum("n_sold") - n_placed).alias("n_unplaced"),
    ]
    Output(spark, output).save(
        "sales_placement", address_sales.groupBy("city").agg(*coverage_aggs)
    )

    totals = [F.sum(name).alias(name) for name in ("n_sold", "n_rentals")]
    matched = join_points_to_polygons(
        address_sales.filter(has_coordinates()), neighborhoods, "boundary_id"
    )
    return (
        neighborhoods.select("boundary_id", "city", "boundary_name")
        .join(matched.groupBy("boundary_id").agg(*totals), "boundary_id", "left")
        .fillna(0)
        .unionByName(
            address_sales.filter(~has_coordinates()).groupBy("city").agg(*totals), True
        )
        .withColumn("conversion_rate", F.try_divide("n_rentals", "n_sold"))
    )


def address_inference(spark: SparkSession, source: Source) -> DataFrame:
    """Propose an address for each listing of the merged registry that has no street number.

    Parcel addresses are placed along their streets and scored by their distance from the
    listing's blurred position, times the odds of any `clue` and of an `unused_permit`. With equal
    evidence the nearer address scores higher, so the two nearest per kind of evidence are sure to
    hold the best and the runner-up. `confidence` is the margin between their scores, divided by
    their sum plus `EVEN_SCORE`, so it is high only if the evidence is both strong and unrivalled.
    The proposal is null if nothing is in reach.
    """
    data = Datasets(spark, source)
    listings = checkpointed(_listings_with_best_positions(data))
    with_address = _filter_and_normalize_addresses(
        listings.filter(has_street_address())
    )
    without_address = listings.filter(F.col("street_number").isNull())

    evidence = _explode_evidence(
        same_host=F.col("host_id"), owner_name=first_word("host_name"), nearby=F.lit("")
    )
    query_points = (
        without_address.filter(has_coordinates())
        .select("listing_id", "city", "lat", "lon", evidence)
        .withColumn("unused_permit", F.explode(F.lit([True, False])))
    )
    join_keys = ["city", "clue", "clue_value", "unused_permit"]
    sites = _build_candidate_sites(
        data, with_address, query_points.select("city", "clue", "clue_value")
    )
    candidates = nearest_within(query_points, sites, RADIUS_M, 2, join_keys)
    best_candidates = _select_best_candidates(candidates)
    return without_address.select("listing_id", "city").join(
        best_candidates, "listing_id", "left"
    )


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    distance_weight = F.exp(-((F.col("distance_m") / SCATTER_M) ** 2) / 2)
    permit_odds = F.when(F.col("unused_permit"), UNUSED_PERMIT_ODDS).otherwise(1.0)
    score = F.round(
        distance_weight * permit_odds * lookup_value(F.col("clue"), EVIDENCE_ODDS), 6
    )
    scored = candidates.withColumn("score", score)

    order_by = [-F.col("score"), "site"]
    best_per_address = first_per_key(scored, ["listing_id", "site"], order_by)
    top_two = top_k_per_key(best_per_address, ["listing_id"], order_by, 2)
    best = first_per_key(
        top_two, ["listing_id"], order_by, F.sum("score").alias("total")
    )
    margin = 2 * F.col("score") - F.col("total")
    return best.select(
        "listing_id",
        "site.street_number",
        F.col("site.street").alias("street_name"),
        F.round("distance_m", 1).alias("distance_m"),
        "clue",
        "unused_permit",
        F.round(margin / (F.col("total") + EVEN_ODDS_SCORE), 4).alias("confidence"),
    )


def _normalize_address(df: DataFrame) -> DataFrame:
    """Normalize each row's address into the `ADDRESS_KEY` columns."""
    normalized = {
        "street": tidy_street_name("street_name"),
        "street_number": normalize_text("street_number"),
    }
    other_columns = (
        name for name in df.columns if name not in ("street_name", "street_number")
    )
    return df.select(*other_columns, with_pushdown_barrier(**normalized))


def _filter_and_normalize_addresses(df: DataFrame) -> DataFrame:
    return _normalize_address(df.filter(permits.has_address()))


def _geocode_parcels(data: Datasets) -> DataFrame:
    """Return every distinct parcel address with `lat`, `lon` and `placed_by`."""
    address_key = list(ADDRESS_KEY)
    parcel_key = list(sales.PARCEL_KEY)
    parcels = checkpointed(
        _filter_and_normalize_addresses(ensure_parallelism(data.raw("parcels"))).select(
            *address_key, "parcel_number"
        )
    )
    addresses = checkpointed(parcels.select(*address_key).distinct())
    geocoded = geocode(
        addresses, _filter_and_normalize_addresses(data.located), data.streets
    )
    estimated = checkpointed(addresses.join(geocoded, address_key, "left"))

    survey_point = Point(valid_latitude(F.col("lat")), valid_longitude(F.col("lon")))
    points = data.raw("parcel_points").filter(
        (survey_point.lat != 0) | (survey_point.lon != 0)
    )
    points = points.withColumn("parcel_number", blank_to_null(F.trim("parcel_number")))
    points = points.select(
        *parcel_key, "point_id", *survey_point.aliased("survey_")
    ).dropna()
    parcels = parcels.withColumn("parcel_number", F.trim("parcel_number"))
    surveyed_parcels = skew_join(
        parcels, last_per_key(points, parcel_key, ["point_id"]), parcel_key
    )
    error_m = distance_m(Point.named(), Point.named("survey_"))
    valid_surveys = skew_join(surveyed_parcels, estimated, address_key).filter(
        ~has_coordinates() | (error_m <= MAX_SURVEY_ERROR_M)
    )
    candidates = valid_surveys.select(
        *address_key,
        *Point.named("survey_").aliased(""),
        F.lit("survey").alias("placed_by"),
        "point_id",
    ).unionByName(
        estimated.withColumn("placed_by", F.when(has_coordinates(), "street")), True
    )
    return last_per_key(candidates, address_key, ["point_id"]).drop("point_id")


def _explode_evidence(**values: Column) -> Column:
    """Generate one (`clue`, `clue_value`) row for each non-null value."""
    structs = [
        F.struct(F.lit(evidence_type).alias("clue"), value.alias("clue_value"))
        for evidence_type, value in values.items()
    ]
    return F.inline(F.filter(F.array(*structs), lambda x: x["clue_value"].isNotNull()))


def _listings_with_best_positions(data: Datasets) -> DataFrame:
    """Return the merged registry with host columns.

    Listings without a street number use the mean of their distinct observed positions.
    """
    sightings = checkpointed(data.sightings)
    observed_positions = (
        sightings.filter(has_coordinates())
        .select("listing_id", "lat", "lon")
        .distinct()
    )
    mean_positions = observed_positions.groupBy("listing_id").agg(
        *Point(F.avg("lat"), F.avg("lon")).aliased("mean_")
    )
    merged = registry.upsert_sightings(data.stored, pages.latest_sightings(sightings))
    with_hosts = hosts.backfill_hosts(merged, hosts.get_latest_hosts(data.details))
    position_columns = [
        F.coalesce(
            F.when(F.col("street_number").isNull(), F.col(f"mean_{axis}")), axis
        ).alias(axis)
        for axis in ("lat", "lon")
    ]
    return with_hosts.join(mean_positions, "listing_id", "left").select(
        "listing_id",
        "city",
        "street_number",
        "street_name",
        *hosts.HOST_COLUMNS,
        *position_columns,
    )


def _build_candidate_sites(
    data: Datasets, known_listings: DataFrame, query_keys: DataFrame
) -> DataFrame:
    """Return one row per geocoded parcel address and piece of evidence pointing to it.

    Owner and host evidence is prefiltered against `query_keys`, because a name or host that no
    listing in the city looks up can never produce a match.
    """
    address_key = list(ADDRESS_KEY)
    parcels = checkpointed(
        _filter_and_normalize_addresses(ensure_parallelism(data.raw("parcels")))
        .withColumn("text", normalize_owner_text("owner_raw"))
        .select(*address_key, parties(F.col("text"))["given"].alias("given_names"))
    )
    addresses = checkpointed(parcels.select(*address_key).distinct())
    owners = parcels.select(*address_key, F.explode("given_names").alias("given"))
    owner_evidence = owners.select(
        *address_key, _explode_evidence(owner_name=first_word("given"))
    )
    host_evidence = known_listings.select(
        *address_key, _explode_evidence(same_host=F.col("host_id"))
    )
    identity_evidence = prefilter_by_bloom_filter(
        owner_evidence.union(host_evidence), query_keys
    ).distinct()
    evidence = addresses.select(
        *address_key, _explode_evidence(nearby=F.lit(""))
    ).union(identity_evidence)
    permitted_addresses = (
        _filter_and_normalize_addresses(data.raw("permits"))
        .select(*address_key)
        .distinct()
    )
    unused_permits = permitted_addresses.join(
        known_listings.select(*address_key).distinct(), address_key, "left_anti"
    )
    geocoded = (
        geocode(addresses, known_listings.filter(has_coordinates()), data.streets)
        .join(
            unused_permits.withColumn("unused_permit", F.lit(True)), address_key, "left"
        )
        .fillna({"unused_permit": False})
    )
    return skew_join(evidence, geocoded, address_key).withColumn(
        "site", F.struct("street", "street_number")
    )
