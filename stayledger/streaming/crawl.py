"""Streaming jobs that ingest and monitor crawled pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.dates import SECONDS_PER_DAY, seconds_between, utc_date
from stayledger.operators import hosts, pages
from stayledger.session import cached
from stayledger.sources.inputs import Source, stream_input
from stayledger.sources.outputs import Output, UpsertTable
from stayledger.streaming.sinks import FILES_PER_BATCH, run_foreach_batch, run_file_sink

LATE_THRESHOLD_SECONDS = 3600
SESSION_GAP = "30 minutes"
# The salt is part of the join state, so this must not change once a stream has a checkpoint.
LOOKUP_SALT_BUCKETS = 16


def _stream_deduplicated_pages(
    spark: SparkSession, source: Source, files_per_batch: int, **extra_columns: Column
) -> DataFrame:
    """Stream parsed, deduplicated pages, computing `extra_columns` before the shuffle.

    Spark prunes unused columns from that shuffle, but not unused nested fields of `listings`.
    """
    raw_pages = stream_input(spark, source, "search_pages", files_per_batch)
    return pages.deduplicate_pages(
        pages.parse_pages(raw_pages).withColumns(extra_columns)
    )


def stream_sightings_ingest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate incoming search pages and extract their sightings.

    Appends sightings to `sighting_log` and invalid pages to `quarantine/sighting_log`.
    """
    out = Output(spark, output)
    sightings = out.log("sighting_log")
    quarantine = out.log("quarantine/sighting_log")

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            quarantine.write(pages.get_invalid_pages(batch), f"batch{batch_id}")
            sightings.write(pages.sightings(batch), f"batch{batch_id}")

    parsed = _stream_deduplicated_pages(spark, source, files_per_batch)
    return run_foreach_batch(parsed, sightings, append_batch)


def stream_crawl_health(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count failed responses, results and late pages by city and UTC hour.

    Upserts `crawl_health`. A page that is saved late updates the hour in which it was fetched.
    """
    parsed = _stream_deduplicated_pages(spark, source, files_per_batch)
    hourly_metrics = (
        parsed.groupBy(
            "city", F.window("fetched_at", "1 hour")["start"].alias("window_start")
        )
        .agg(
            F.count("*").alias("n_pages"),
            F.count_if(~pages.is_valid_page()).alias("n_bad"),
            F.sum(F.when(pages.is_valid_page(), F.col("n_results")).otherwise(0)).alias(
                "n_results"
            ),
            F.count_if(
                seconds_between("fetched_at", "saved_at") > LATE_THRESHOLD_SECONDS
            ).alias("n_late"),
        )
        .withColumn("bad_share", F.col("n_bad") / F.col("n_pages"))
    )
    table = UpsertTable(Output(spark, output), "crawl_health", ["city", "window_start"])
    return run_foreach_batch(
        hourly_metrics, table, lambda batch, _: table.upsert(batch)
    )


def stream_crawl_sessions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Sessionize each area's requests, starting a new session after a gap of over 30 minutes.

    A late page can merge two sessions, so each batch upserts `request_slots`, an aggregate per tile
    and 30-minute window. No session gap fits inside a window, so each slot's first and last
    requests yield the same sessions as all requests would. These are written to `crawl_sessions`.
    """
    slots = (
        stream_input(spark, source, "search_pages", files_per_batch)
        .select("fetch_id", "area_id", "tile_idx", "fetched_at")
        .dropDuplicates(["fetch_id"])
        .groupBy(
            "area_id",
            "tile_idx",
            F.window("fetched_at", SESSION_GAP)["start"].alias("slot"),
        )
        .agg(
            F.min("fetched_at").alias("first"),
            F.max("fetched_at").alias("last"),
            F.count("*").alias("n_pages"),
        )
    )
    out = Output(spark, output)
    table = UpsertTable(out, "request_slots", ["area_id", "tile_idx", "slot"])
    sessions = (
        run_foreach_batch(slots, table, lambda batch, _: table.upsert(batch))
        .select("*", F.posexplode(F.array("first", "last")).alias("side", "at"))
        .groupBy("area_id", F.session_window("at", SESSION_GAP))
        .agg(
            F.min("at").alias("session_start"),
            F.max("at").alias("session_end"),
            F.sum(F.when(F.col("side") == 0, F.col("n_pages"))).alias("n_pages"),
            F.size(F.collect_set("tile_idx")).cast("long").alias("n_tiles"),
        )
        .drop("session_window")
    )
    return out.save("crawl_sessions", sessions)


def stream_host_lookups(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Join each usable host lookup to the pages that showed the listing in the preceding 24 hours.

    Either stream may arrive first. Appends to `lookup_sightings`. The UTC date is part of the join
    key, so a lookup is never compared with a listing's full history. To reduce skew within a day,
    pages are salted by `fetch_id` and each lookup is replicated to every salt bucket.
    """
    listing_ids = F.array_distinct("listings.listing_id")
    parsed = _stream_deduplicated_pages(
        spark, source, files_per_batch, listing_ids=listing_ids
    )
    sightings = parsed.select(
        "fetch_id",
        "run_date",
        "city",
        F.col("fetched_at").alias("shown_at"),
        F.pmod(F.hash("fetch_id"), F.lit(LOOKUP_SALT_BUCKETS)).alias("salt"),
        F.explode("listing_ids").alias("listing_id"),
    ).withColumn("shown_on", utc_date("shown_at"))

    details = hosts.parse_details(
        stream_input(spark, source, "detail_pages", files_per_batch)
    )
    lookups = hosts.get_usable_responses(details).dropDuplicates(["lookup_id"])
    wait_seconds = seconds_between("shown_at", "fetched_at")
    lookup_date = utc_date("fetched_at")
    lookup_sightings = (
        lookups.withColumn(
            "shown_on", F.explode(F.array(lookup_date, F.date_sub(lookup_date, 1)))
        )
        .withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_SALT_BUCKETS - 1)))
        )
        .join(sightings, ["listing_id", "shown_on", "salt"])
        .filter(wait_seconds.between(0, SECONDS_PER_DAY))
        .select(
            *(
                "lookup_id",
                "fetch_id",
                "listing_id",
                "run_date",
                "city",
                *hosts.HOST_COLUMNS,
            ),
            F.floor(wait_seconds).alias("wait_seconds"),
        )
    )
    return run_file_sink(lookup_sightings, Output(spark, output), "lookup_sightings")
