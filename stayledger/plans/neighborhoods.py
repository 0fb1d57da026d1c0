"""Load neighborhood and zoning boundaries, and report on the rentals inside them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.algorithms.containment import join_points_to_polygons
from stayledger.algorithms.joins import skew_join
from stayledger.algorithms.ranking import (
    number_sorted_partitions,
    range_partition_and_sort,
)
from stayledger.functions import geo
from stayledger.functions.addresses import ADDRESS_KEYS
from stayledger.functions.dates import format_utc_timestamp
from stayledger.operators import permits, registry, sales, shapes
from stayledger.plans.datasets import Datasets
from stayledger.session import checkpointed
from stayledger.sources.csv_files import write_small_csv_folders
from stayledger.sources.inputs import Source
from stayledger.sources.outputs import Output

REPORT_ORDER = ("street_name", "street_number", "sale_id")


def boundary_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate neighborhood and zoning boundaries, and compute their size and bounding box.

    Writes valid geometries to `boundaries` as multipolygons, and invalid ones to
    `quarantine/boundaries`.
    """
    out = Output(spark, output)
    parsed = checkpointed(
        shapes.parse_boundaries(Datasets(spark, source).raw("boundaries"))
    )
    out.quarantine("boundaries", shapes.get_invalid_boundaries(parsed))

    rings = F.flatten("polygons")
    metrics = {
        "n_polygons": F.array_size("polygons"),
        "n_holes": F.array_size(rings) - F.array_size("polygons"),
        "n_positions": F.array_size(F.flatten(rings)),
        **geo.bounding_box(F.flatten(rings)),
    }
    with_metrics = parsed.withColumns(metrics)
    out.save("boundaries", shapes.get_valid_boundaries(with_metrics))
    return with_metrics.select("boundary_id", "city", "layer", "is_valid", *metrics)


def listing_boundaries(spark: SparkSession, source: Source) -> DataFrame:
    """Join each listing with coordinates to all neighborhoods and zones that contain or touch it."""
    datasets = Datasets(spark, source)
    boundaries = datasets.boundaries()
    points = datasets.located.select("listing_id", "lat", "lon")
    matches = join_points_to_polygons(points, boundaries, "boundary_id")
    enriched = skew_join(matches, boundaries, ["boundary_id"])
    return enriched.select("listing_id", "boundary_id", "layer", "boundary_name")


def neighborhood_rental_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct rental addresses per neighborhood, including neighborhoods with none."""
    datasets = Datasets(spark, source)
    neighborhoods = datasets.boundaries("neighborhood")
    matches = join_points_to_polygons(
        registry.get_address_points(datasets.stored), neighborhoods, "boundary_id"
    )
    counts = matches.groupBy("boundary_id").agg(F.count("*").alias("n_addresses"))
    neighborhood_names = neighborhoods.select("boundary_id", "city", "boundary_name")
    return neighborhood_names.join(counts, "boundary_id", "left").fillna(
        {"n_addresses": 0}
    )


def neighborhood_sales_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cutoff: date = sales.DEFAULT_CUTOFF,
) -> DataFrame:
    """Report the latest sale since `cutoff` of each parcel at a rental address, by neighborhood.

    Writes `sales_report` as CSV, partitioned by neighborhood and sorted by street name and
    number. Deeds with unparseable dates and invalid boundaries are written to `quarantine`.
    """
    datasets = Datasets(spark, source)
    out = Output(spark, output)
    parsed = checkpointed(shapes.parse_boundaries(datasets.raw("boundaries")))
    out.quarantine("boundaries", shapes.get_invalid_boundaries(parsed))

    neighborhoods = shapes.get_valid_boundaries(parsed).filter(
        F.col("layer") == "neighborhood"
    )
    matches = join_points_to_polygons(
        registry.get_address_points(datasets.stored), neighborhoods, "boundary_id"
    )
    rentals = checkpointed(
        matches.select(
            "boundary_id", *ADDRESS_KEYS[:2], F.col("street_key").alias("street_name")
        )
    )

    # Filter deeds by parcel, not address: a later deed under another address must take precedence.
    deeds = datasets.raw("parcel_sales")
    candidate_parcels = sales.get_candidate_parcels(deeds, rentals)
    latest_sales, invalid_deeds = sales.get_latest_sales_and_invalid_deeds(
        deeds, cutoff, candidate_parcels
    )
    out.quarantine("parcel_sales", invalid_deeds)

    rental_sales = skew_join(latest_sales.drop("parcel_number"), rentals, ADDRESS_KEYS)
    # Writing many small files is slow regardless of size, so AQE must not coalesce the partitions.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_sales = range_partition_and_sort(
        rental_sales, ["boundary_id"], REPORT_ORDER, num_partitions
    )

    out.table("sales_report").publish(
        lambda path: _write_sales_report(sorted_sales, path)
    )
    detail_cols = ("city", "street_name", "street_number", "sold_at", "sale_amount")
    return number_sorted_partitions(sorted_sales, "row_no").select(
        "boundary_id", "sale_id", "row_no", *detail_cols
    )


def _write_sales_report(sorted_sales: DataFrame, path: str) -> None:
    report = sorted_sales.select(
        "boundary_id",
        F.col("street_name").alias("street name"),
        F.col("street_number").alias("street number"),
        format_utc_timestamp("sold_at").alias("SaleDate"),
        F.col("sale_amount").alias("SaleAmount"),
    )
    write_small_csv_folders(report, path, "boundary_id")


def neighborhood_compliance(
    spark: SparkSession,
    source: Source,
    *,
    permit_year: int = permits.DEFAULT_PERMIT_YEAR,
) -> DataFrame:
    """Compute each neighborhood's listing counts by permit status and density per square kilometer."""
    datasets = Datasets(spark, source)
    neighborhoods = datasets.boundaries("neighborhood")
    listings = datasets.with_status(datasets.located, permit_year)
    points = listings.select("listing_id", "lat", "lon", "status")
    counts = (
        join_points_to_polygons(points, neighborhoods, "boundary_id")
        .groupBy("boundary_id")
        .agg(F.count("*").alias("n_listings"), *permits.status_counts())
    )
    bbox = geo.bounding_box(F.flatten(F.flatten("polygons")))
    center_lat = (bbox["min_lat"] + bbox["max_lat"]) / 2
    area = F.col("area_km2")
    return (
        neighborhoods.withColumn(
            "area_km2", geo.area_km2(F.col("polygons"), center_lat)
        )
        .join(counts, "boundary_id", "left")
        .fillna(0, counts.columns)
        .select("boundary_id", "city", *counts.columns[1:], area)
        .withColumn("listings_per_km2", F.when(area > 0, F.col("n_listings") / area))
    )
