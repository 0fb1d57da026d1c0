"""Permit list ingestion and registry compliance checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayledger.algorithms.containment import join_points_to_polygons
from stayledger.algorithms.joins import skew_join
from stayledger.algorithms.ranking import first_per_key
from stayledger.algorithms.spelling import edit_distance_join
from stayledger.algorithms.subtotals import rollup_with_subtotals
from stayledger.functions.addresses import (
    ADDRESS_KEYS,
    ASSESSOR_ADDRESS_KEYS,
    has_street_address,
    has_coordinates,
    normalize_text,
    tidy_street_name,
)
from stayledger.operators import pages, parcels, permits, registry
from stayledger.operators.permits import DEFAULT_PERMIT_YEAR
from stayledger.plans.datasets import Datasets
from stayledger.session import checkpointed
from stayledger.sources.inputs import Source, get_permit_years
from stayledger.sources.outputs import Output


def permit_list_ingest(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Ingest the yearly lists of approved addresses, counting how often each address is listed.

    Writes `permits`, partitioned by year, and returns the full table. Rows with a blank street
    number or name go to `quarantine/permits`, also partitioned by year. In both tables, exactly
    the partitions for the years in the source are overwritten.
    """
    out = Output(spark, output)
    raw_permits = Datasets(spark, source).raw("permits")
    permits_df = checkpointed(raw_permits)
    years = get_permit_years(source, raw_permits)
    quarantine = out.partitioned_table("quarantine/permits", "permit_year")
    quarantine.write(permits_df.filter(~permits.has_address()), reloaded=years)
    grouped = permits_df.filter(permits.has_address()).groupBy(*permits_df.columns)
    table = out.partitioned_table("permits", "permit_year")
    return table.write(grouped.agg(F.count("*").alias("n_rows")), reloaded=years)


def permit_status(
    spark: SparkSession, source: Source, *, permit_year: int = DEFAULT_PERMIT_YEAR
) -> DataFrame:
    """Classify each stored listing as `approved`, `unapproved` or `unknown` (no street number)."""
    data = Datasets(spark, source)
    status_df = data.with_status(data.stored, permit_year)
    return status_df.select("listing_id", "city", "n_permits", "approved", "status")


def compliance_summary(
    spark: SparkSession, source: Source, *, permit_year: int = DEFAULT_PERMIT_YEAR
) -> DataFrame:
    """Count listings by permit status for each city and room type, with subtotals.

    A listing is active if its `last_seen` date is the latest in its city. The approval rate
    excludes listings whose address is unknown.
    """
    data = Datasets(spark, source)
    latest_dates = data.stored.groupBy("city").agg(F.max("last_seen").alias("latest"))
    listings = skew_join(
        data.with_status(data.stored, permit_year), latest_dates, ["city"], "left"
    )
    summary = rollup_with_subtotals(
        listings,
        {"city": "city", "room_type": "room_type"},
        F.count("status").alias("n_listings"),
        *permits.status_counts(),
        F.count_if(F.col("last_seen") == F.col("latest")).alias("n_active"),
    )
    n_checked = F.col("n_approved") + F.col("n_unapproved")
    return summary.withColumn("approval_rate", F.try_divide("n_approved", n_checked))


def compliance_history(spark: SparkSession, source: Source) -> DataFrame:
    """Count each run's listings by point-in-time permit status, along with status transitions.

    A listing's address as of the run date, including edits, is checked against the city's latest
    permit list as of the run's year. Transitions are relative to its previous run in that city.
    """
    data = Datasets(spark, source)
    run_keys = ["city", "run_date"]
    snapshots = checkpointed(data.snapshots("city"))
    years = (
        data.raw("permits")
        .groupBy("city")
        .agg(F.collect_set("permit_year").alias("years"))
    )
    effective_year = F.array_max(
        F.filter("years", lambda year: year <= F.year("run_date"))
    )
    runs = snapshots.select(*run_keys).distinct().join(years, "city", "left")
    with_address = registry.addresses_as_of(
        snapshots, data.stored, data.raw("registry_edits")
    )
    with_year = skew_join(
        with_address,
        runs.select(*run_keys, effective_year.alias("permit_year")),
        run_keys,
    )
    permits_df = data.raw("permits").distinct().withColumn("approved", F.lit(True))

    status = F.col("status")
    prev_status = F.col("earlier")
    listing_window = Window.partitionBy("city", "listing_id").orderBy("run_date")
    return (
        skew_join(with_year, permits_df, [*ADDRESS_KEYS, "permit_year"], "left")
        .withColumn("status", permits.status())
        .withColumn("earlier", F.lag(status).over(listing_window))
        .groupBy(*run_keys, "permit_year")
        .agg(
            F.count("*").alias("n_listings"),
            *permits.status_counts(),
            F.count_if((prev_status == "unknown") & (status != "unknown")).alias(
                "n_identified"
            ),
            F.count_if((prev_status == "unapproved") & (status == "approved")).alias(
                "n_legalized"
            ),
            F.count_if((prev_status == "approved") & (status == "unapproved")).alias(
                "n_lapsed"
            ),
        )
    )


def unused_permits(
    spark: SparkSession, source: Source, *, permit_year: int = DEFAULT_PERMIT_YEAR
) -> DataFrame:
    """List approved addresses with no matching listing, as candidates for unknown addresses.

    `held_before` and `renewed` flag addresses on the previous and next year's lists, respectively.
    """
    data = Datasets(spark, source)
    year = F.col("permit_year")
    permitted = (
        data.raw("permits")
        .filter(permits.has_address() & year.between(permit_year - 1, permit_year + 1))
        .groupBy(*ADDRESS_KEYS)
        .agg(
            F.count_if(year == permit_year).alias("n_rows"),
            F.bool_or(year < permit_year).alias("held_before"),
            F.bool_or(year > permit_year).alias("renewed"),
        )
        .filter(F.col("n_rows") > 0)
    )
    return permitted.join(
        data.stored.select(*ADDRESS_KEYS).distinct(), list(ADDRESS_KEYS), "left_anti"
    )


def permit_renewals(spark: SparkSession, source: Source) -> DataFrame:
    """Count renewed, added and lapsed addresses between each city's consecutive permit lists.

    A year for which the city has no list is skipped rather than treated as having no permits.
    """
    permits_df = (
        Datasets(spark, source).raw("permits").filter(permits.has_address()).distinct()
    )
    year = F.col("permit_year")
    city_window, address_window = (
        Window.partitionBy(*keys).orderBy(year) for keys in (["city"], ADDRESS_KEYS)
    )
    transitions = (
        permits_df.withColumn("listed_before", F.lag(year).over(address_window))
        .groupBy("city", year, "listed_before")
        .count()
        .withColumn(
            "previous_year",
            F.max(year).over(city_window.rangeBetween(Window.unboundedPreceding, -1)),
        )
    )
    renewed_count = F.when(
        F.col("listed_before") == F.col("previous_year"), F.col("count")
    ).otherwise(0)
    return (
        transitions.groupBy("city", year, "previous_year")
        .agg(
            F.sum("count").alias("n_addresses"), F.sum(renewed_count).alias("n_renewed")
        )
        .withColumn("n_added", F.col("n_addresses") - F.col("n_renewed"))
        .withColumn(
            "n_lapsed",
            F.lag("n_addresses", 1, 0).over(city_window) - F.col("n_renewed"),
        )
    )


def permit_near_matches(
    spark: SparkSession,
    source: Source,
    *,
    permit_year: int = DEFAULT_PERMIT_YEAR,
    max_edits: int = 2,
) -> DataFrame:
    """Fuzzy-match unapproved listings to permits to find addresses that differ only in spelling.

    After normalizing case, periods, whitespace and street suffixes, street numbers must be equal
    and street names within an edit distance of `max_edits`. Returns the closest permit for each
    matched listing, with the permit's original spelling.
    """
    data = Datasets(spark, source)
    blocking_keys = ["city", "number"]
    unapproved = checkpointed(
        data.with_status(data.stored, permit_year)
        .filter(F.col("status") == "unapproved")
        .select(
            "listing_id",
            "city",
            normalize_text("street_number").alias("number"),
            tidy_street_name("street_name").alias("name"),
        )
    ).dropna()
    raw_address_cols = ["permit_street_name", "permit_street_number"]
    permitted = permits.get_permitted_addresses(
        data.raw("permits"), permit_year
    ).select(
        "city",
        normalize_text("street_number").alias("number"),
        tidy_street_name("street_name").alias("permit_name"),
        F.col("street_name").alias("permit_street_name"),
        F.col("street_number").alias("permit_street_number"),
    )
    permitted = checkpointed(
        first_per_key(permitted, [*blocking_keys, "permit_name"], raw_address_cols)
    ).dropna()

    addresses = unapproved.drop("listing_id").distinct()
    candidates = edit_distance_join(
        addresses, permitted, blocking_keys, "name", "permit_name", max_edits
    )
    best_matches = first_per_key(
        candidates, addresses.columns, ["edit_distance", *raw_address_cols]
    )
    return skew_join(unapproved, best_matches, addresses.columns).select(
        "listing_id",
        "city",
        "permit_street_number",
        "permit_street_name",
        "edit_distance",
    )


def permit_zone_flags(
    spark: SparkSession, source: Source, *, permit_year: int = DEFAULT_PERMIT_YEAR
) -> DataFrame:
    """Check whether each listing is inside a permit zone, and flag those there without a permit."""
    data = Datasets(spark, source)
    points = data.located.select("listing_id", "lat", "lon")
    zone_matches = join_points_to_polygons(
        points, data.boundaries("permit_zone"), "boundary_id"
    )
    n_zones = F.col("n_zones")
    status = F.col("status")
    finding = (
        F.when(n_zones.isNull(), "no_location")
        .when(n_zones == 0, "not_required")
        .when(status == "approved", "permitted")
        .when(status == "unapproved", "violation")
        .otherwise("address_needed")
    )
    return (
        data.with_status(data.stored, permit_year)
        .join(zone_matches.groupBy("listing_id").count(), "listing_id", "left")
        .withColumn("n_zones", F.when(has_coordinates(), F.coalesce("count", F.lit(0))))
        .select("listing_id", "city", status, n_zones, finding.alias("finding"))
    )


def enforcement_worklist(
    spark: SparkSession, source: Source, *, permit_year: int | None = None
) -> DataFrame:
    """List the addresses currently advertised inside a permit zone without a permit.

    A listing is advertised if it appears in the `last_seen` run, the latest with a valid page for
    its city. Its address and coordinates come from the merged registry with all manual edits
    applied. Each city's latest permit list is used unless `permit_year` is given. Addresses are
    normalized on both sides of the join, so that differences in case, whitespace or street suffix
    do not trigger an enforcement notice.
    """
    data = Datasets(spark, source)
    normalized_cols = {
        "street_number": normalize_text("street_number"),
        "street_name": tidy_street_name("street_name"),
    }
    valid_pages = checkpointed(data.deliveries.filter(pages.is_valid_page()))
    latest_runs = valid_pages.groupBy("city").agg(F.max("run_date").alias("run_date"))
    current_sightings = pages.sightings(
        skew_join(valid_pages, latest_runs, ["city", "run_date"])
    )
    active_ids = current_sightings.select(
        "listing_id", "city", F.col("run_date").alias("last_seen")
    ).distinct()
    merged = registry.upsert_sightings(
        data.stored, pages.latest_sightings(pages.sightings(valid_pages))
    )
    edited = registry.apply_edits(merged, data.raw("registry_edits")).withColumns(
        normalized_cols
    )
    listings = edited.select("listing_id", *ADDRESS_KEYS, "lat", "lon", "review_count")
    advertised = checkpointed(listings.join(active_ids, ["listing_id", "city"]))

    permits_df = data.raw("permits")
    if permit_year is not None:
        permits_df = permits_df.filter(F.col("permit_year") == permit_year)
    latest_years = permits_df.groupBy("city").agg(
        F.max("permit_year").alias("permit_year")
    )
    permitted = (
        skew_join(permits_df, latest_years, latest_years.columns)
        .withColumns(normalized_cols)
        .select(*ADDRESS_KEYS)
    )
    unpermitted = skew_join(
        advertised.filter(has_street_address() & has_coordinates()),
        permitted.distinct(),
        ADDRESS_KEYS,
        "left_anti",
    )
    return (
        join_points_to_polygons(
            unpermitted, data.boundaries("permit_zone"), "boundary_id"
        )
        .drop("boundary_id")
        .distinct()
        .groupBy(*ADDRESS_KEYS, "last_seen")
        .agg(
            F.count("*").alias("n_listings"),
            F.min("listing_id").alias("first_listing_id"),
            F.sum(F.coalesce("review_count", F.lit(0))).alias("total_reviews"),
        )
    )


def address_match_audit(
    spark: SparkSession, source: Source, *, permit_year: int = DEFAULT_PERMIT_YEAR
) -> DataFrame:
    """Count listings per city whose address matches no parcel, or multiple parcels or permits.

    `n_extra_rows` is the number of rows this join fan-out adds to a refreshed registry and its counts.
    """
    data = Datasets(spark, source)
    parcel_counts = (
        parcels.get_whole_parcels(data.raw("parcels"))
        .groupBy(*ASSESSOR_ADDRESS_KEYS)
        .count()
    )
    addresses = data.stored.groupBy(*ADDRESS_KEYS).agg(F.count("*").alias("n_here"))
    matched = parcels.join_by_address(
        data.with_status(addresses, permit_year), parcel_counts
    )
    n_listings = F.col("n_here")
    n_permits = F.col("n_permits")
    n_parcels = F.col("count")
    rows_per_listing = F.greatest(n_permits, F.lit(1)) * F.coalesce(n_parcels, F.lit(1))

    def count_listings_if(condition: Column) -> Column:
        return F.sum(F.when(condition, n_listings).otherwise(0))

    return matched.groupBy("city").agg(
        F.sum(n_listings).alias("n_listings"),
        count_listings_if(has_street_address()).alias("n_addressed"),
        count_listings_if(has_street_address() & n_parcels.isNull()).alias(
            "n_no_parcel"
        ),
        count_listings_if(n_parcels > 1).alias("n_multi_parcel"),
        count_listings_if(n_permits > 1).alias("n_multi_permit"),
        F.sum(n_listings * (rows_per_listing - 1)).alias("n_extra_rows"),
    )
