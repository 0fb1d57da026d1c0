"""Extract and backfill host details, and summarize host portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayledger.algorithms.ranking import first_per_key, top_k_per_key
from stayledger.functions.addresses import street_key
from stayledger.operators import hosts
from stayledger.operators.permits import DEFAULT_PERMIT_YEAR
from stayledger.plans.datasets import Datasets
from stayledger.session import checkpointed
from stayledger.sources.inputs import Source
from stayledger.sources.outputs import Output


def host_details(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Extract each listing's host ID and name from its latest usable detail response.

    Writes the result to `hosts`. Responses that aren't valid JSON or lack the detail page are
    written to `quarantine/detail_pages`.
    """
    out = Output(spark, output)
    parsed = checkpointed(Datasets(spark, source).details)
    out.quarantine("detail_pages", hosts.get_malformed_responses(parsed))
    return out.save("hosts", hosts.get_latest_hosts(parsed))


def host_backfill(spark: SparkSession, source: Source) -> DataFrame:
    """Backfill missing host IDs and names on stored listings without overwriting existing values."""
    return Datasets(spark, source).hosted.select(
        "listing_id", "city", "host_id", "host_name", "filled_id", "filled_name"
    )


def host_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stored host IDs and names that differ from the latest lookup.

    The backfill never overwrites existing values, so a change of host is only visible here.
    """
    datasets = Datasets(spark, source)
    latest_hosts = hosts.get_latest_hosts(datasets.details).select(
        "listing_id", "lookup_id", F.struct(*hosts.HOST_COLUMNS).alias("found")
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("stored_value"),
            F.col("found")[name].alias("found_value"),
        )
        for name in hosts.HOST_COLUMNS
    ]
    return (
        datasets.stored.join(latest_hosts, "listing_id")
        .select("listing_id", "city", "lookup_id", F.inline(F.array(*comparisons)))
        .filter(F.col("stored_value") != F.col("found_value"))
    )


def host_lookup_worklist(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return the stored listings with a missing host ID or name, along with their lookup keys.

    `answered` flags listings that already have a usable response. The rest are written to
    `host_worklist` so that an interrupted lookup can resume.
    """
    datasets = Datasets(spark, source)
    missing_id = F.col("host_id").isNull()
    missing_name = F.col("host_name").isNull()
    response_counts = (
        hosts.get_usable_responses(datasets.details).groupBy("listing_id").count()
    )
    worklist = checkpointed(
        datasets.stored.filter(missing_id | missing_name)
        .join(response_counts, "listing_id", "left")
        .select(
            "listing_id",
            "city",
            missing_id.alias("needs_host_id"),
            missing_name.alias("needs_host_name"),
            hosts.lookup_key(F.col("listing_id")).alias("lookup_key"),
            F.col("count").isNotNull().alias("answered"),
        )
    )
    Output(spark, output).save(
        "host_worklist", worklist.filter(~F.col("answered")).drop("answered")
    )
    return worklist


def host_portfolios(
    spark: SparkSession, source: Source, *, permit_year: int = DEFAULT_PERMIT_YEAR
) -> DataFrame:
    """Aggregate each host's listings, addresses, reviews and missing permits across cities.

    `host_name` is the most frequent name on the host's listings.
    """
    datasets = Datasets(spark, source)
    hosted = datasets.with_status(
        datasets.hosted.filter(F.col("host_id").isNotNull()), permit_year
    )
    listings = checkpointed(
        hosted.select(
            "host_id",
            "host_name",
            "city",
            "street_number",
            street_key(),
            "status",
            "review_count",
        )
    )
    name_counts = listings.groupBy("host_id", "host_name").agg(
        F.count("host_name").alias("n_uses")
    )
    host_names = first_per_key(
        name_counts, ["host_id"], [-F.col("n_uses"), "host_name"]
    ).drop("n_uses")
    host_stats = listings.groupBy("host_id").agg(
        F.count("*").alias("n_listings"),
        F.count_distinct("city").alias("n_cities"),
        F.count_distinct("city", "street_number", "street_key").alias("n_addresses"),
        F.count_if(F.col("status") == "unapproved").alias("n_unapproved"),
        F.sum(F.coalesce("review_count", F.lit(0))).alias("total_reviews"),
    )
    return host_names.join(host_stats, "host_id")


def top_hosts_by_city(
    spark: SparkSession, source: Source, *, top: int = 10
) -> DataFrame:
    """Rank each city's top hosts by listing count, with their share of listings with a known host."""
    hosted = Datasets(spark, source).hosted.filter(F.col("host_id").isNotNull())
    listing_counts = checkpointed(
        hosted.groupBy("city", "host_id").agg(F.count("*").alias("n_listings"))
    )
    city_totals = listing_counts.groupBy("city").agg(
        F.sum("n_listings").alias("market")
    )
    top_hosts = top_k_per_key(
        listing_counts, ["city"], [F.desc("n_listings"), "host_id"], top, "host_rank"
    )
    running_total = F.sum("n_listings").over(
        Window.partitionBy("city").orderBy("host_rank")
    )
    return top_hosts.join(city_totals, "city").select(
        "city",
        "host_id",
        "host_rank",
        "n_listings",
        (F.col("n_listings") / F.col("market")).alias("share"),
        (running_total / F.col("market")).alias("cumulative_share"),
    )
