"""Jobs that plan crawls, load their search pages and audit their completeness."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.algorithms.chains import traverse_linked_lists
from stayledger.algorithms.containment import join_points_to_boxes
from stayledger.algorithms.joins import skew_join
from stayledger.operators import pages, tiles
from stayledger.plans.datasets import Datasets
from stayledger.session import checkpointed, ensure_parallelism
from stayledger.sources.inputs import Source
from stayledger.sources.outputs import Output

CRAWLED_TILE_KEY = ("run_date", "area_id", "tile_idx")


def search_tile_grid(
    spark: SparkSession, source: Source, *, n: int = tiles.DEFAULT_TILES_PER_SIDE
) -> DataFrame:
    """Split each search box into `n` x `n` tiles, so that no search hits the result limit."""
    return tiles.build_tile_grid(Datasets(spark, source).raw("search_areas"), n)


def adaptive_search_tiles(
    spark: SparkSession,
    source: Source,
    *,
    capacity: int = tiles.PAGE_SIZE,
    max_depth: int = 10,
) -> DataFrame:
    """Split search boxes into quadrants until each tile's known listings fit on one result page.

    `tile_path` lists the quadrant indices from the root box down. A listing exactly on a split line
    is assigned to the north or east tile. Empty tiles are included.
    """
    data = Datasets(spark, source)
    return tiles.build_adaptive_tiles(
        data.raw("search_areas"), data.located, capacity, max_depth
    )


def listings_in_search_boxes(spark: SparkSession, source: Source) -> DataFrame:
    """Join located listings to the search boxes that contain them, regardless of city.

    A null `area_id` marks a listing that no crawl would find.
    """
    data = Datasets(spark, source)
    points = data.located.select(
        "listing_id", "lat", "lon", F.col("city").alias("own_city")
    )
    matches = join_points_to_boxes(points, data.raw("search_areas")).select(
        "listing_id", "area_id", (F.col("city") == F.col("own_city")).alias("same_city")
    )
    return points.select("listing_id").join(matches, "listing_id", "left")


def search_page_validation(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Validate every saved search response against the expected schema and quarantine failures.

    Writes `quarantine/search_pages`. With `strict`, any invalid page then raises ValueError.
    """
    validated = checkpointed(Datasets(spark, source).pages.drop("listings"))
    invalid_pages = Output(spark, output).quarantine(
        "search_pages", pages.get_invalid_pages(validated)
    )
    if strict and (
        first := invalid_pages.select("fetch_id", "status").orderBy("fetch_id").first()
    ):
        raise ValueError(
            f"Search page {first.fetch_id} failed validation: {first.status}"
        )
    return validated.select("fetch_id", "run_date", "city", "status", "n_results")


def search_sightings(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Flatten the search responses into one typed row per listing shown in the searched city.

    Writes `sightings`, and writes invalid pages in full to `quarantine/search_pages`.
    """
    out = Output(spark, output)
    parsed = checkpointed(Datasets(spark, source).pages)
    out.quarantine("search_pages", pages.get_invalid_pages(parsed))
    return out.save("sightings", pages.sightings(parsed))


def listing_snapshots(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Deduplicate each run's sightings across tiles and pages, keeping the latest per listing.

    Writes `snapshots` partitioned by run and returns the full table. Only the runs in the source, or
    only `run_date` if given, are overwritten; a run without any sightings is left empty.
    """
    data = Datasets(spark, source)
    raw_pages = data.raw("search_pages")
    if run_date:
        raw_pages = raw_pages.filter(F.col("run_date") == run_date)
    parsed = pages.deduplicate_pages(pages.parse_pages(ensure_parallelism(raw_pages)))
    snapshots = pages.snapshots(
        pages.sightings(parsed), "city", *pages.ADVERTISED_COLUMNS
    )
    table = Output(spark, output).partitioned_table("snapshots", "run_date")
    return table.write(snapshots, reloaded=[run_date] if run_date else data.run_dates)


def search_resume_worklist(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    n: int = tiles.DEFAULT_TILES_PER_SIDE,
) -> DataFrame:
    """List the search pages that interrupted crawls still have to fetch, with tile and cursor.

    In every run, each tile needs its first page and a page for each next cursor on its valid
    pages. `n_failed` counts the failed attempts so far. Writes `search_worklist`.
    """
    data = Datasets(spark, source)
    grid = tiles.build_tile_grid(data.raw("search_areas"), n)
    run_dates = data.raw("search_pages").agg(F.collect_set("run_date")).scalar()
    first_pages = grid.select(
        F.explode(run_dates).alias("run_date"),
        "area_id",
        "tile_idx",
        F.lit("due").alias("event"),
    )
    # Each page emits `done` or `failed` for its own cursor, and `due` for its next cursor, if any.
    fetch_event = F.when(pages.is_valid_page(), "done").otherwise("failed")
    next_event = F.when(F.col("next_cursor").isNotNull(), "due")
    stacked_events = F.stack(
        F.lit(2), "page_cursor", fetch_event, "next_cursor", next_event
    )
    events = data.pages.select(
        *CRAWLED_TILE_KEY, stacked_events.alias("page_cursor", "event")
    )

    event = F.col("event")
    pending = (
        events.unionByName(first_pages, allowMissingColumns=True)
        .groupBy(*CRAWLED_TILE_KEY, "page_cursor")
        .agg(
            (F.bool_or(event == "due") & ~F.bool_or(event == "done")).alias(
                "is_pending"
            ),
            F.count_if(event == "failed").alias("n_failed"),
        )
        .filter("is_pending")
    )
    worklist = skew_join(pending, grid, ["area_id", "tile_idx"]).select(
        *CRAWLED_TILE_KEY, "page_cursor", "city", *tiles.BBOX_COLUMNS, "n_failed"
    )
    return Output(spark, output).save("search_worklist", worklist)


def crawl_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count each crawled tile's pages, failures, results, sightings and distinct and exclusive listings."""
    tile_key = list(CRAWLED_TILE_KEY)
    parsed = checkpointed(
        Datasets(spark, source).pages.select(
            *tile_key,
            "status",
            "n_results",
            F.col("listings.listing_id").alias("listing_ids"),
        )
    )
    page_stats = parsed.groupBy(*tile_key).agg(
        F.count("*").alias("n_pages"),
        F.count_if(~pages.is_valid_page()).alias("n_bad"),
        F.sum(F.when(pages.is_valid_page(), F.col("n_results"))).alias("n_results"),
        F.sum(F.array_size("listing_ids")).alias("n_sightings"),
    )
    tile_listings = parsed.select(
        *tile_key, F.explode("listing_ids").alias("listing_id")
    ).distinct()
    listing_counts = tile_listings.groupBy(*tile_key).agg(
        F.count("*").alias("n_listings")
    )
    exclusive_counts = (
        tile_listings.groupBy("run_date", "listing_id")
        .agg(
            F.count("*").alias("n_tiles"),
            *(F.min(name).alias(name) for name in tile_key[1:]),
        )
        .filter(F.col("n_tiles") == 1)
        .groupBy(*tile_key)
        .agg(F.count("*").alias("n_only_here"))
    )
    return (
        page_stats.join(listing_counts, tile_key, "left")
        .join(exclusive_counts, tile_key, "left")
        .fillna(0)
    )


def cursor_chain_walk(spark: SparkSession, source: Source) -> DataFrame:
    """Follow each tile's pagination cursors from its first page to check that the crawl finished.

    The outcome is `complete`, `broken` (a cursor has no valid page), `loop` or `not_started`. If a
    cursor has several valid pages, the latest fetch is used. `n_orphans` counts unreachable pages.
    """
    tile_key = list(CRAWLED_TILE_KEY)
    valid_fetch_id = F.when(pages.is_valid_page(), F.col("fetch_id"))
    cursors = checkpointed(
        Datasets(spark, source)
        .pages.groupBy(*tile_key, F.col("page_cursor").alias("cursor"))
        .agg(
            F.bool_or(pages.is_valid_page()).alias("is_link"),
            F.max_by("next_cursor", valid_fetch_id).alias("next_cursor"),
        )
    )
    links = cursors.filter("is_link")
    stop_cursor_lookup = links.select(
        *tile_key, F.col("cursor").alias("stop_cursor"), "is_link"
    )
    n_reached = F.coalesce("n_reached", F.lit(0))
    outcome = (
        F.when(n_reached == 0, "not_started")
        .when(F.col("stop_cursor").isNull(), "complete")
        .when(F.col("is_link"), "loop")
        .otherwise("broken")
    )
    return (
        cursors.groupBy(*tile_key)
        .agg(F.count_if("is_link").alias("n_links"))
        .join(traverse_linked_lists(links, tile_key), tile_key, "left")
        .join(stop_cursor_lookup, [*tile_key, "stop_cursor"], "left")
        .select(
            *tile_key,
            outcome.alias("outcome"),
            "stop_cursor",
            n_reached.alias("n_reached"),
            (F.col("n_links") - n_reached).alias("n_orphans"),
        )
    )
