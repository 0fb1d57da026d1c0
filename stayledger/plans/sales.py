"""Ingest recorded deeds and relate property sales to rentals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayledger.algorithms.joins import prefilter_by_bloom_filter, skew_join
from stayledger.algorithms.ranking import (
    compute_exact_medians,
    first_per_key,
    with_row_number,
)
from stayledger.algorithms.subtotals import rollup_with_subtotals
from stayledger.functions.addresses import ADDRESS_KEYS, has_street_address, street_key
from stayledger.functions.dates import utc_date
from stayledger.operators import pages, registry, sales
from stayledger.operators.sales import DEFAULT_CUTOFF
from stayledger.plans.datasets import Datasets
from stayledger.session import checkpointed, with_settings
from stayledger.sources.inputs import Source
from stayledger.sources.outputs import Output

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The maximum relative rank error of `percentile_approx` is 1 / accuracy.
QUANTILE_ACCURACY = 2000
# Tasks sort by the partition column unless they may open more writers than there are date statuses.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def sales_ingest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load the deed exports and parse their mixed-format dates into timestamps.

    Writes `sales` partitioned by `date_status`, so rows with unparseable dates can be copied to
    `quarantine/parcel_sales` without scanning the other partitions. With `strict`, such a row
    raises ValueError before `sales` is replaced.
    """
    datasets = Datasets(spark, source)
    output_folder = Output(spark, output)
    is_unreadable = F.col("date_status") == "unreadable"
    parsed_df = datasets.sales.withColumn(
        "sale_date", F.when(is_unreadable, F.col("sale_date"))
    )

    # Validate the new version after writing but before committing, so exports are parsed only once.
    def write_and_validate(path: str) -> None:
        with_settings(parsed_df, UNSORTED_WRITE_SETTINGS).write.partitionBy(
            "date_status"
        ).parquet(path)
        invalid_df = (
            spark.read.schema(parsed_df.schema).parquet(path).filter(is_unreadable)
        )
        output_folder.quarantine(
            "parcel_sales", invalid_df.select(*datasets.raw("parcel_sales").columns)
        )
        if strict and (bad_row := invalid_df.orderBy("sale_id").first()):
            raise ValueError(
                f"Sale {bad_row.sale_id} has the unreadable date {bad_row.sale_date!r}"
            )

    table = output_folder.table("sales")
    table.publish(write_and_validate, schema=parsed_df.schema)
    return table.read().select(*sales.SALE_COLUMNS, "date_status")


def latest_parcel_sales(
    spark: SparkSession, source: Source, *, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the most recent sale of each parcel since `cutoff`.

    A later zero-amount sale supersedes an earlier priced one. Timestamp ties go to the higher amount.
    """
    return sales.latest_sales(Datasets(spark, source).sales, cutoff)


def parcel_deed_history(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each parcel's deeds, latest first, to show how its latest sale is selected.

    `deed_no` is 1 for the selected deed and `n_deeds` for the oldest; undated deeds rank last.
    """
    deeds_df = Datasets(spark, source).sales.select(*sales.SALE_COLUMNS)
    return with_row_number(
        deeds_df, sales.PARCEL_KEY, sales.latest_sale_order(), "deed_no", size="n_deeds"
    )


def parcel_resales(spark: SparkSession, source: Source) -> DataFrame:
    """Pair each priced sale with the parcel's previous one to report holding periods and gains."""
    return sales.pair_repeat_sales(Datasets(spark, source).sales)


def rental_sales_by_year(
    spark: SparkSession, source: Source, *, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Compare the count and exact median price of sales at rental addresses with other sales."""
    datasets = Datasets(spark, source)
    priced_df = datasets.sales.filter(sales.is_priced() & sales.sold_since(cutoff))
    flagged_df = sales.with_rental_flag(
        priced_df, registry.get_rental_addresses(datasets.stored)
    )
    with_year_df = flagged_df.withColumn("sale_year", F.year(utc_date("sold_at")))
    is_rental = F.col("is_rental")
    sale_count = F.col("n")
    median = F.col("median")
    return (
        compute_exact_medians(
            with_year_df, ["city", "sale_year", "is_rental"], "sale_amount"
        )
        .groupBy("city", "sale_year")
        .agg(
            F.sum(sale_count).alias("n_sales"),
            F.sum(F.when(is_rental, sale_count).otherwise(0)).alias("n_rental_sales"),
            F.max(F.when(is_rental, median)).alias("median_rental"),
            F.max(F.when(~is_rental, median)).alias("median_other"),
        )
    )


def sales_turned_rentals(
    spark: SparkSession, source: Source, *, within_days: int = 365
) -> DataFrame:
    """Find homes that were bought and then listed, using the last sale as of the first-seen date.

    Manual edits are applied to the addresses. A listing is `converted` if it is new to the registry
    and was first seen at most `within_days` after a priced sale.
    """
    datasets = Datasets(spark, source)
    first_seen_df = datasets.sightings.groupBy("listing_id").agg(
        F.min("run_date").alias("first_seen"),
        F.max_by("city", F.struct(*pages.SIGHTING_ORDER)).alias("seen_in"),
    )
    enriched_df = first_seen_df.join(datasets.stored, "listing_id", "left").withColumns(
        {"is_new": F.col("city").isNull(), "city": F.coalesce("city", "seen_in")}
    )
    listings_df = checkpointed(
        registry.apply_edits(enriched_df, datasets.raw("registry_edits"))
        .filter(has_street_address())
        .withColumn("street_name", street_key())
        .select("listing_id", *ADDRESS_KEYS, "first_seen", "is_new")
    )
    with_sale_df = _last_sale_as_of(
        listings_df, datasets.sales.filter(sales.is_priced()), "first_seen"
    )
    days_before = F.datediff("first_seen", utc_date("sale.sold_at"))
    is_converted = F.coalesce(
        F.col("is_new") & (days_before <= within_days), F.lit(False)
    )
    return with_sale_df.select(
        "listing_id",
        "city",
        "first_seen",
        "is_new",
        "sale.*",
        days_before.alias("days_before"),
        is_converted.alias("converted"),
    )


def _last_sale_as_of(df: DataFrame, deeds_df: DataFrame, date_col: str) -> DataFrame:
    """As-of join each row to the latest `sale` at its address on or before `date_col`.

    Both sides are deduplicated by address and date, then unioned and forward-filled, which avoids
    a many-to-many join of listings and sales at the same address. Deeds are reduced before their
    first shuffle, so the number of distinct dates bounds the rows one address sends to a task.
    """
    join_keys = [*ADDRESS_KEYS, date_col]
    lookup_keys_df = df.select(*join_keys).distinct()
    deed_cols = ["sale_id", "sold_at", "sale_amount"]
    candidates_df = prefilter_by_bloom_filter(
        deeds_df.select(*ADDRESS_KEYS, *deed_cols), df.select(*ADDRESS_KEYS)
    )
    daily_df = first_per_key(
        candidates_df.withColumn(date_col, utc_date("sold_at")),
        join_keys,
        sales.latest_sale_order(),
    )
    sale_events_df = daily_df.select(*join_keys, F.struct(*deed_cols).alias("deed"))
    is_lookup_row = F.col("deed").isNull()
    address_window = Window.partitionBy(*ADDRESS_KEYS).orderBy(date_col, is_lookup_row)
    filled_df = (
        sale_events_df.unionByName(lookup_keys_df, allowMissingColumns=True)
        .withColumn("sale", F.last("deed", ignorenulls=True).over(address_window))
        .filter(is_lookup_row)
    )
    return skew_join(df, filled_df.drop("deed"), join_keys, "left")


def approx_sale_quantiles(
    spark: SparkSession, source: Source, *, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute approximate sale price quantiles since `cutoff`, per city and overall."""
    priced_df = Datasets(spark, source).sales.filter(
        sales.is_priced() & sales.sold_since(cutoff)
    )
    quantiles = F.percentile_approx(
        "sale_amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return rollup_with_subtotals(
        priced_df,
        {"city": "city"},
        F.count("sale_amount").alias("n_sales"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )
