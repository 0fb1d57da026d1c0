"""Streaming jobs that update the registry and detect new listings and delistings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.algorithms.containment import join_points_to_polygons
from stayledger.algorithms.ranking import first_per_key
from stayledger.functions.addresses import has_coordinates
from stayledger.operators import pages, registry
from stayledger.operators.registry import LISTING_COLUMNS
from stayledger.plans.datasets import Datasets
from stayledger.session import cached, checkpointed, ensure_parallelism
from stayledger.sources.inputs import Source, stream_input
from stayledger.sources.outputs import Output, UpsertTable
from stayledger.streaming.sinks import FILES_PER_BATCH, detached, run_foreach_batch


def stream_registry_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Merge incoming search pages into the registry, with the same result as `registry_merge`.

    The first call snapshots the stored listings as `seed_registry`. Each batch upserts the latest
    sighting per listing into `live_sightings`, where a late or replayed page never overwrites a
    newer one. Once the stream has caught up, the sightings are merged with the seed, in a single
    write, into `live_registry`. Invalid pages go to `quarantine/live_sightings`.
    """
    out = Output(spark, output)
    run_date, *order_within_run = pages.SIGHTING_ORDER
    newest_first = [
        F.bitwise_not(sort_key)
        for sort_key in (F.unix_date(run_date), *order_within_run)
    ]
    sightings_table = UpsertTable(out, "live_sightings", ["listing_id"], newest_first)
    quarantine = UpsertTable(out, "quarantine/live_sightings", ["fetch_id"])
    seed_table = out.table("seed_registry")
    live_table = out.table("live_registry")
    if not seed_table.exists():
        seed_table.write(Datasets(spark, source).stored.select(*LISTING_COLUMNS))

    def upsert_batch(batch: DataFrame, _: int) -> None:
        with cached(pages.parse_pages(ensure_parallelism(batch))) as parsed:
            quarantine.upsert(pages.get_invalid_pages(parsed))
            sightings_table.upsert(pages.latest_sightings(pages.sightings(parsed)))

    latest_sightings = run_foreach_batch(
        stream_input(spark, source, "search_pages", files_per_batch),
        sightings_table,
        upsert_batch,
    )
    if live_table.current_tag() != (
        sightings_version := str(sightings_table.current().number)
    ):
        merged = registry.upsert_sightings(seed_table.read(), latest_sightings)
        live_table.write(merged.select(*LISTING_COLUMNS), sightings_version)
    return live_table.read()


def stream_new_listing_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit one alert per listing missing from the registry, flagging whether it needs a permit.

    Each alert holds the earliest sighting and is updated if an earlier one arrives late. Upserts
    `new_listing_alerts`. `in_permit_zone` is null for a sighting without coordinates.
    """
    datasets = Datasets(spark, source)
    known_ids = checkpointed(
        datasets.raw("registry_rows").select("listing_id").distinct()
    )
    zones = datasets.boundaries("permit_zone")
    alerts = UpsertTable(Output(spark, output), "new_listing_alerts", ["listing_id"])
    alert_columns = ("listing_id", "first_seen_at", "city", "title", "lat", "lon")

    def upsert_alerts(batch: DataFrame, _: int) -> None:
        with detached(batch, spark) as batch_sightings:
            new_listings = batch_sightings.join(known_ids, "listing_id", "left_anti")
            points = new_listings.filter(has_coordinates()).select(
                "listing_id", "lat", "lon"
            )
            zone_counts = (
                join_points_to_polygons(points, zones, "boundary_id")
                .groupBy("listing_id")
                .count()
            )
            in_zone = F.when(has_coordinates(), F.col("count").isNotNull()).alias(
                "in_permit_zone"
            )
            alerts.upsert(
                new_listings.join(zone_counts, "listing_id", "left").select(
                    *alert_columns, in_zone
                )
            )

    parsed = pages.parse_pages(
        stream_input(spark, source, "search_pages", files_per_batch)
    )
    sightings = pages.sightings(parsed, "fetched_at").withColumnRenamed(
        "fetched_at", "first_seen_at"
    )
    earliest_sightings = first_per_key(
        sightings.select(*alert_columns, "fetch_id", "pos"),
        ["listing_id"],
        ["first_seen_at", "fetch_id", "pos"],
    )
    return run_foreach_batch(earliest_sightings, alerts, upsert_alerts)


def stream_delistings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    silent_days: int = 90,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Report listings that were not seen for more than `silent_days`, and whether they reappeared.

    Each batch upserts `sighting_gaps` with each listing's long gaps between runs and the open gap
    after its last run; a late page can shorten or remove a gap. A sentinel row with a null id
    tracks the latest run date across all pages. Once the stream has caught up, open gaps are
    measured up to that date, and all gaps over the threshold are written to `silences`.
    """
    parsed = pages.parse_pages(
        stream_input(spark, source, "search_pages", files_per_batch)
    )
    ids_with_sentinel = F.array_append(
        F.coalesce("listings.listing_id", F.array()), None
    )
    runs = (
        parsed.select("run_date", F.explode(ids_with_sentinel).alias("listing_id"))
        .groupBy("listing_id")
        .agg(F.sort_array(F.collect_set("run_date")).alias("runs"))
    )

    def get_gap_after(run_date: Column, index: Column) -> Column:
        next_run = F.get("runs", index + 1)
        is_open_or_long = next_run.isNull() | (
            F.datediff(next_run, run_date) > silent_days
        )
        gap = F.struct(run_date.alias("last_seen"), next_run.alias("returned_on"))
        return F.when(is_open_or_long, gap)

    gaps = runs.select(
        "listing_id", F.array_compact(F.transform("runs", get_gap_after)).alias("gaps")
    )
    out = Output(spark, output)
    table = UpsertTable(out, "sighting_gaps", ["listing_id"])
    current_gaps = run_foreach_batch(gaps, table, lambda batch, _: table.upsert(batch))

    exploded_gaps = current_gaps.select("listing_id", F.inline("gaps"))
    latest_run_date = (
        exploded_gaps.filter(F.col("listing_id").isNull())
        .agg(F.max("last_seen"))
        .scalar()
    )
    days_silent = F.datediff(F.coalesce("returned_on", latest_run_date), "last_seen")
    is_delisting = F.col("listing_id").isNotNull() & (
        F.col("days_silent") > silent_days
    )
    return out.save(
        "silences",
        exploded_gaps.withColumn("days_silent", days_silent).filter(is_delisting),
    )
