"""Human-readable Markdown reports for each city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.algorithms.joins import skew_join
from stayledger.algorithms.ranking import last_per_key, top_k_per_key
from stayledger.functions.addresses import (
    ASSESSOR_ADDRESS_KEYS,
    has_street_address,
    street_key,
)
from stayledger.functions.text import render_template, safe_folder_name, markdown_escape
from stayledger.operators import history, pages, parcels, permits, registry
from stayledger.plans.datasets import Datasets
from stayledger.session import checkpointed, ensure_parallelism
from stayledger.sources.inputs import Source
from stayledger.sources.outputs import Output

REPORT_TEMPLATE = """# Short-term rentals in {city}

Listings in the registry: {n_listings}, of which entire homes: {n_entire_homes}.

## Permits for {permit_year}

| Approved | Unapproved | Address unknown |
| ---: | ---: | ---: |
| {n_approved} | {n_unapproved} | {n_unknown} |

{compliance}

## Largest hosts

{hosts}

## Largest owners

{owners}

## Recent changes

{changes}"""
COMPLIANCE_TEMPLATE = (
    "Of the listings with a street number, {percent}% are at an approved address."
)
RANKING_ITEM_TEMPLATE = "{rank}. {name}: {n_listings} listed, {n_unapproved} unapproved"
CHANGES_TEMPLATE = """Listings seen in the run of {run_date}: {n_seen}.

- Seen for the first time: {n_new}
- Back after a pause: {n_returned}
- Gone since the run before: {n_gone}"""
FALLBACK_MESSAGES = {
    "hosts": "No host is known yet.",
    "owners": "No listing has been matched to a parcel's owner yet.",
    "changes": "No run has seen a listing here yet.",
}


def city_readable_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    permit_year: int = permits.DEFAULT_PERMIT_YEAR,
    top: int = 5,
) -> DataFrame:
    """Generate a report of each city's rentals, compliance, top hosts and owners, and recent churn.

    Returns one row per city in the merged registry, with summary metrics and the Markdown text in
    `report`. Writes the reports to `city_reports`, partitioned by city.
    """
    data = Datasets(spark, source)
    snapshots = checkpointed(data.snapshots("city", *pages.ADVERTISED_COLUMNS))
    latest_snapshots = last_per_key(snapshots, ["listing_id"], ["run_date"])
    merged = registry.upsert_sightings(data.stored, latest_snapshots).drop(
        "title", "comments"
    )
    listings = checkpointed(data.with_status(merged, permit_year))

    count_aggs = [F.count("*").alias("n_listings"), *permits.status_counts()]
    city_metrics = listings.groupBy("city").agg(
        *count_aggs,
        F.count_if(F.col("room_type") == "entire_home").alias("n_entire_homes"),
    )
    host_label = render_template(
        "{name} (host {id})", name=F.min("host_name"), id=F.col("host_id")
    )
    host_counts = (
        listings.dropna(subset="host_id")
        .groupBy("city", "host_id")
        .agg(F.ltrim(host_label).alias("name"), *count_aggs)
    )
    by_address = listings.filter(has_street_address()).groupBy(
        "city", "street_number", street_key()
    )
    address_owners = parcels.get_address_owners(data.raw("parcels"), listings).dropna()
    owner_counts = (
        skew_join(address_owners, by_address.agg(*count_aggs), ASSESSOR_ADDRESS_KEYS)
        .groupBy("city", F.col("owner_name").alias("name"))
        .agg(*(F.sum(name).alias(name) for name in ("n_listings", "n_unapproved")))
    )
    churn = history.compute_churn(snapshots.select("city", "listing_id", "run_date"))
    latest_churn = last_per_key(churn, ["city"], ["run_date"])

    sections = (
        city_metrics.join(
            _render_top_holders(host_counts, top, "hosts"), "city", "left"
        )
        .join(_render_top_holders(owner_counts, top, "owners"), "city", "left")
        .join(
            latest_churn.select(
                "city", _render(CHANGES_TEMPLATE, latest_churn).alias("changes")
            ),
            "city",
            "left",
        )
        .fillna(FALLBACK_MESSAGES)
    )
    approval_rate = F.try_divide(
        "n_approved", F.col("n_approved") + F.col("n_unapproved")
    )
    compliance = F.when(
        approval_rate.isNull(), "No listing has a street number yet."
    ).otherwise(
        render_template(
            COMPLIANCE_TEMPLATE, percent=F.round(100 * approval_rate).cast("int")
        )
    )
    report = _render(
        REPORT_TEMPLATE,
        sections,
        city=markdown_escape("city"),
        permit_year=F.lit(permit_year),
        compliance=compliance,
    )
    reports = checkpointed(
        sections.select(*city_metrics.columns, report.alias("report"))
    )

    output_df = ensure_parallelism(reports).select(
        "report", safe_folder_name("city").alias("place")
    )
    Output(spark, output).table("city_reports").publish(
        output_df.write.partitionBy("place").text
    )
    return reports


def _render(template: str, df: DataFrame, **overrides: Column) -> Column:
    return render_template(
        template, **({name: F.col(name) for name in df.columns} | overrides)
    )


def _render_top_holders(
    holder_counts: DataFrame, top_k: int, output_col: str
) -> DataFrame:
    """Render each city's `top_k` hosts or owners by listing count as a numbered list."""
    top_holders = top_k_per_key(
        holder_counts, ["city"], [F.desc("n_listings"), "name"], top_k
    )
    line = _render(
        RANKING_ITEM_TEMPLATE, top_holders, name=markdown_escape("name")
    ).alias("line")
    sorted_lines = F.sort_array(F.collect_list(F.struct("rank", line)))["line"]
    return top_holders.groupBy("city").agg(
        F.array_join(sorted_lines, "\n").alias(output_col)
    )
