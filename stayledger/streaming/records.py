"""Streaming jobs that check incoming deeds and manual edits against the static tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.algorithms.joins import skew_join
from stayledger.functions.addresses import ASSESSOR_ADDRESS_KEYS
from stayledger.operators import parcels, permits, registry, sales
from stayledger.plans.datasets import Datasets
from stayledger.session import checkpointed
from stayledger.sources.inputs import Source, stream_input
from stayledger.sources.outputs import Output, UpsertTable
from stayledger.streaming.sinks import FILES_PER_BATCH, detached, run_foreach_batch


def stream_latest_sales(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cutoff: date = sales.DEFAULT_CUTOFF,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain the latest sale per parcel and flag sales at addresses in the registry.

    Each batch upserts `winning_deeds`, where a late-arriving deed replaces the stored one only if
    it ranks higher. Once the stream has caught up, the sales are flagged against the current
    registry and written to `latest_sales`. Unparseable dates go to `quarantine/latest_sales`.
    """
    out = Output(spark, output)
    rental_addresses = registry.get_rental_addresses(Datasets(spark, source).stored)
    table = UpsertTable(
        out, "winning_deeds", sales.PARCEL_KEY, sales.latest_sale_order()
    )
    quarantine = out.log("quarantine/latest_sales")

    def upsert_batch(deeds: DataFrame, batch_id: int) -> None:
        batch_sales, invalid_deeds = sales.get_latest_sales_and_invalid_deeds(
            deeds, cutoff
        )
        quarantine.write(invalid_deeds, f"batch{batch_id}")
        table.upsert(batch_sales)

    latest_sales = run_foreach_batch(
        stream_input(spark, source, "parcel_sales", files_per_batch),
        table,
        upsert_batch,
    )
    return out.save(
        "latest_sales", sales.with_rental_flag(latest_sales, rental_addresses)
    )


def stream_edit_permit_checks(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    permit_year: int = permits.DEFAULT_PERMIT_YEAR,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Check each manually entered address against the permits and parcels of the listing's city.

    The verdict is `not_stored`, `approved`, `no_such_parcel` (probably a typo) or `unapproved`.
    Edits are deduplicated by `edit_id` and appended to `edit_checks`.
    """
    datasets = Datasets(spark, source)
    listing_cities = checkpointed(datasets.stored.select("listing_id", "city"))
    permitted_addresses = checkpointed(
        permits.get_permitted_addresses(datasets.raw("permits"), permit_year)
    )
    whole_parcels = parcels.get_whole_parcels(datasets.raw("parcels"))
    parcel_counts = checkpointed(whole_parcels.groupBy(*ASSESSOR_ADDRESS_KEYS).count())
    checks = Output(spark, output).log("edit_checks")

    is_stored = F.col("city").isNotNull()
    n_parcels = F.coalesce("count", F.lit(0))
    verdict = (
        F.when(~is_stored, "not_stored")
        .when(F.col("approved"), "approved")
        .when(n_parcels == 0, "no_such_parcel")
        .otherwise("unapproved")
    )

    def classify_edits(edits: DataFrame) -> DataFrame:
        edits_with_city = skew_join(edits, listing_cities, ["listing_id"], "left")
        edits_with_status = permits.with_permit_status(
            edits_with_city, permitted_addresses
        )
        return parcels.join_by_address(edits_with_status, parcel_counts).select(
            "edit_id",
            "listing_id",
            "city",
            F.when(is_stored, F.col("approved")).alias("approved"),
            F.when(is_stored, n_parcels).alias("n_parcels"),
            verdict.alias("verdict"),
        )

    def check_batch(batch: DataFrame, batch_id: int) -> None:
        with detached(batch, spark) as edits:
            checks.write(classify_edits(edits), f"batch{batch_id}")

    address_edits = (
        stream_input(spark, source, "registry_edits", files_per_batch)
        .filter(permits.has_address())
        .select("edit_id", "listing_id", "street_number", "street_name")
        .dropDuplicates(["edit_id"])
    )
    return run_foreach_batch(address_edits, checks, check_batch)
