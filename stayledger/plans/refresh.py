"""The main job: refresh and save the registry, then publish its map markers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayledger.algorithms.joins import prefilter_by_broadcast
from stayledger.operators import hosts, markers, pages, registry
from stayledger.operators.enrichment import enrich_listings
from stayledger.operators.permits import DEFAULT_PERMIT_YEAR
from stayledger.operators.reconciliation import (
    CELL_COLUMNS,
    cells_as_strings,
    get_crawl_changes,
    reconcile,
)
from stayledger.operators.registry import LISTING_COLUMNS
from stayledger.plans.datasets import Datasets
from stayledger.plans.registry import quarantine_lines
from stayledger.session import checkpointed, ensure_parallelism
from stayledger.sources.copies import compute_copy_digests, read_copies, read_curated
from stayledger.sources.csv_files import write_csv
from stayledger.sources.inputs import (
    Source,
    compute_input_fingerprints,
    is_input_configured,
    read_incremental,
    short_digest,
)
from stayledger.sources.outputs import Output
from stayledger.sources.saved_registry import RegistryStore
from stayledger.sources.schemas import SCHEMAS, REVISION_HEADER

FEED_TABLES = ("search_pages", "detail_pages", "permits", "parcels")


def registry_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    permit_year: int = DEFAULT_PERMIT_YEAR,
    copies: Sequence[str] = (),
) -> DataFrame:
    """Upsert search results into the registry and enrich it with hosts, approval, owners and counts.

    A listing appears once per matching permit row and parcel. Hosts of new listings are backfilled
    on the next refresh. Writes the next version of `registry`, `quarantine/search_pages`,
    `quarantine/registry_rows`, and two exports sorted lexicographically by id: `registry_csv`
    with the 16 registry headers, and `editable_registry`, which adds each row's city and revision.

    The first refresh starts from the `registry_rows` input, or from an empty registry; later ones
    start from the last committed registry. Pass manually edited CSV files as `copies`, or one at a
    time as `registry_rows`. Only cells that differ from a file's base revision are applied, so no
    file reverts another's edits. When edits to a cell conflict, the saved value is kept and the
    others are logged to `registry_conflicts`. Every change, whether manual or from the crawl, is
    logged to `registry_history` with its old value.

    Steps already completed for the same files and feeds are skipped. The `parsed_pages` log and
    the `latest_sightings` table make later refreshes incremental: only search pages from new files
    are parsed and ranked.
    """
    data = Datasets(spark, source)
    store = RegistryStore(Output(spark, output))
    curated_rows = None
    edited_rows = None
    digests = []
    if is_input_configured(source, "registry_rows"):
        curated_rows, digests = _find_unmerged_copies(
            read_curated(spark, source), store, numbered=True
        )
    if copies:
        edited_rows, copy_digests = _find_unmerged_copies(
            checkpointed(read_copies(spark, copies)), store
        )
        digests += copy_digests
    tag = short_digest(
        compute_input_fingerprints(spark, source, FEED_TABLES), permit_year
    )
    if digests or store.table.current_tag() != tag:
        base_listings, manual_changes, conflicts = _merge_manual_edits(
            store, curated_rows, edited_rows
        )
        merged = _merge_crawl_results(base_listings, data, store.out)
        listings = merged.select(*LISTING_COLUMNS)
        enriched = enrich_listings(
            listings, data.raw("permits"), data.raw("parcels"), permit_year
        )
        crawl_changes = get_crawl_changes(
            merged.filter(F.col("before").isNotNull()), "before"
        )
        store.commit(
            enriched, tag, [*manual_changes, crawl_changes], conflicts, digests
        )
    _write_exports(store, permit_year)
    return store.table.read()


def _find_unmerged_copies(
    copy_rows: DataFrame, store: RegistryStore, numbered: bool = False
) -> tuple[DataFrame | None, list[str]]:
    """Return the rows (or None) and digests of the copies whose content is not yet merged."""
    digests = compute_copy_digests(copy_rows, numbered=numbered)
    unmerged = {
        copy: digest
        for copy, digest in digests.items()
        if not store.has_taken_up(digest)
    }
    return copy_rows.filter(F.col("copy").isin(*unmerged)) if unmerged else None, list(
        unmerged.values()
    )


def _merge_manual_edits(
    store: RegistryStore, curated_rows: DataFrame | None, edited_rows: DataFrame | None
) -> tuple[DataFrame, list[DataFrame], list[DataFrame]]:
    """Merge manual edits and return the pre-crawl listings, plus any changes and conflicts."""
    input_dfs = [df for df in (curated_rows, edited_rows) if df is not None]
    if input_dfs:
        quarantine_lines(reduce(DataFrame.unionByName, input_dfs), store.out)
    if store.table.exists():
        base_listings = store.listings()
    else:
        empty_df = store.out.spark.range(0).to(
            StructType.fromDDL(SCHEMAS["registry_rows"])
        )
        initial_rows = empty_df if curated_rows is None else input_dfs.pop(0)
        base_listings = registry.load_listings(initial_rows).select(*LISTING_COLUMNS)
    if not input_dfs:
        return base_listings, [], []

    base_revision = store.revision_of(F.col("stamp"))
    copy_rows = reduce(DataFrame.unionByName, input_dfs).withColumn(
        "base_revision", base_revision
    )
    store.out.save("unreadable_cells", registry.unreadable_cells(copy_rows, "copy"))
    # Skip history up to the oldest base revision, so the cost does not grow with the registry's age.
    min_revision = (
        copy_rows.fillna({"base_revision": 0}).agg(F.min("base_revision")).first()[0]
    )
    reconciled = reconcile(
        base_listings,
        copy_rows,
        store.history().filter(F.col("revision") > min_revision),
    )
    listings = checkpointed(reconciled.listings.select(*LISTING_COLUMNS))
    return listings, [reconciled.changes], [reconciled.conflicts]


def _merge_crawl_results(
    base_listings: DataFrame, data: Datasets, out: Output
) -> DataFrame:
    """Upsert the latest sightings and backfill hosts; `before` holds a changed row's old values."""
    parsed_pages, latest_sightings = _load_pages_and_latest_sightings(data, out)
    out.quarantine("search_pages", pages.get_invalid_pages(parsed_pages))
    cells = F.struct(*CELL_COLUMNS)
    merged = registry.upsert_sightings(
        base_listings.withColumn("before", cells), latest_sightings
    )
    missing_host_ids = base_listings.filter(
        F.isnull("host_id") | F.isnull("host_name")
    ).select("listing_id")
    host_lookups = hosts.parse_details(
        prefilter_by_broadcast(data.raw("detail_pages"), missing_host_ids)
    )
    with_hosts = hosts.backfill_hosts(
        merged, hosts.get_latest_hosts(host_lookups), ~F.col("is_new")
    )
    old_values = F.when(~cells.eqNullSafe(F.col("before")), cells_as_strings("before"))
    return checkpointed(with_hosts.select(*LISTING_COLUMNS, old_values.alias("before")))


def _write_exports(store: RegistryStore, permit_year: int) -> None:
    """Sync both CSV exports with the saved registry, sorting only once."""
    version_tag = f"of{store.table.current().number}"
    editable_table = store.out.table("editable_registry")
    csv_table = store.out.table("registry_csv")
    if editable_table.current_tag() == csv_table.current_tag() == version_tag:
        return
    sorted_df = store.table.read().orderBy("listing_id", "owner_name")
    csv_df = checkpointed(registry.format_for_csv(sorted_df, permit_year))
    with_revision = csv_df.withColumn(REVISION_HEADER, F.lit(store.stamp))
    editable_table.publish(lambda path: write_csv(with_revision, path), version_tag)
    csv_table.publish(lambda path: write_csv(csv_df.drop("city"), path), version_tag)


def _load_pages_and_latest_sightings(
    data: Datasets, out: Output
) -> tuple[DataFrame, DataFrame]:
    """Return all parsed search page deliveries and the latest sighting of each listing.

    Only pages missing from the output folder are parsed and ranked against the saved sightings.
    Both tables are tagged with a bookmark of the files they cover, so a failure between the two
    writes is detected.
    """
    pages_log = out.log("parsed_pages")
    sightings_table = out.table("latest_sightings")
    pages_bookmark = pages_log.current_tag()
    batch = read_incremental(data.spark, data.source, "search_pages", pages_bookmark)
    if batch.mark != pages_bookmark:
        write = pages_log.write if batch.are_additions else pages_log.replace
        write(pages.parse_pages(ensure_parallelism(batch.rows)), batch.mark)
    parsed_pages = pages_log.read()
    sightings_bookmark = sightings_table.current_tag()
    if sightings_bookmark != batch.mark:
        if batch.are_additions and sightings_bookmark == pages_bookmark:
            sightings = pages.sightings(
                pages_log.read_versions(pages_log.current())
            ).unionByName(sightings_table.read())
        else:
            sightings = pages.sightings(parsed_pages)
        sightings_table.write(pages.latest_sightings(sightings), batch.mark)
    return parsed_pages, sightings_table.read()


def refresh_map_markers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    permit_year: int = DEFAULT_PERMIT_YEAR,
    copies: Sequence[str] = (),
    map_link: str = markers.MAP_URL_TEMPLATE,
    listing_link: str = markers.LISTING_URL_TEMPLATE,
) -> DataFrame:
    """Refresh the registry, then publish a map marker for each of its saved rows.

    Markers are green if approved, red if unapproved and gray if the street number is missing.
    `map_link` takes a `{query}` placeholder and `listing_link` a `{listing_id}` placeholder. Writes
    `markers` alongside the outputs of `registry_refresh`; an already completed refresh is skipped.
    """
    out = Output(spark, output)
    registry_df = registry_refresh(
        spark, source, out.folder, permit_year=permit_year, copies=copies
    )
    return out.save("markers", markers.markers(registry_df, map_link, listing_link))


def registry_replay_runs(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Replay all saved runs in date order, as if the registry had been refreshed after each.

    Each run uses only the host lookups available as of its date. `first_run` is the run that
    inserted a listing. Each run builds on the previous version of `registry_by_run` and writes a
    new one tagged with its date; a restart resumes after the last complete version.
    """
    data = Datasets(spark, source)
    out = Output(spark, output)
    table = out.table("registry_by_run")
    if table.exists():
        listings = table.read()
        is_pending = F.col("run_date") > table.current_tag()
    else:
        listings = data.stored.select(
            *LISTING_COLUMNS, F.lit(None).cast("date").alias("first_run")
        )
        is_pending = F.lit(True)
    pending_runs = (
        data.raw("search_pages").filter(is_pending).select("run_date").distinct()
    )
    run_dates = sorted(row.run_date for row in pending_runs.collect())
    if not run_dates:
        return listings

    # Pages and lookups are parsed once; each run then reads only its own partition of snapshots.
    snapshots = data.snapshots("city", *pages.ADVERTISED_COLUMNS).filter(is_pending)
    staged = Output(spark).partitioned_table("snapshots", "run_date").write(snapshots)
    host_history = checkpointed(hosts.build_host_history(data.details))
    for run_date in run_dates:
        is_outdated = F.coalesce(F.col("known_until") <= run_date, F.lit(False))
        hosts_as_of_run = host_history.filter(
            (F.col("known_from") <= run_date) & ~is_outdated
        )
        merged = registry.upsert_sightings(
            listings, staged.filter(F.col("run_date") == run_date)
        )
        with_hosts = hosts.backfill_hosts(merged, hosts_as_of_run, ~F.col("is_new"))
        first_run = F.when(F.col("is_new"), run_date).otherwise(F.col("first_run"))
        listings = table.write(
            with_hosts.select(*LISTING_COLUMNS, first_run.alias("first_run")),
            run_date.isoformat(),
        )
    return listings
