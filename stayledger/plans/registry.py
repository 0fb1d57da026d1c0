"""Individual registry maintenance jobs: load, merge, edit, export and reconcile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.algorithms.joins import skew_join, with_group_totals
from stayledger.algorithms.ranking import last_per_key, with_row_number
from stayledger.functions.text import blanks_to_nulls, single_line
from stayledger.operators import pages, registry
from stayledger.operators.permits import DEFAULT_PERMIT_YEAR
from stayledger.operators.reconciliation import reconcile
from stayledger.operators.registry import LISTING_COLUMNS
from stayledger.plans.datasets import Datasets
from stayledger.session import checkpointed
from stayledger.sources.copies import read_copies
from stayledger.sources.csv_files import read_csv, write_csv
from stayledger.sources.inputs import Source
from stayledger.sources.outputs import Output
from stayledger.sources.schemas import CSV_HEADERS


def registry_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse the stored registry's string cells into one typed row per listing.

    Deduplicates by id, keeping the last of its `n_rows` rows. Writes `stored_registry`, rows
    without an id to `quarantine/registry_rows`, and unparseable cells to `unreadable_cells`.
    """
    out = Output(spark, output)
    raw_df = Datasets(spark, source).raw("registry_rows")
    out.quarantine("registry_rows", registry.get_rows_without_id(raw_df))
    out.save("unreadable_cells", registry.unreadable_cells(raw_df))
    return out.save("stored_registry", registry.load_listings(raw_df))


def registry_issues(spark: SparkSession, source: Source) -> DataFrame:
    """List the stored registry's data quality issues by line, for manual correction.

    `issue` is `no_id`, `superseded` (by a later line with the same id), `half_address`, or
    `unreadable_<column>`; `detail` is the invalid value or the superseding line number.
    """
    df = Datasets(spark, source).raw("registry_rows")
    df = df.withColumns(blanks_to_nulls("listing_id", "street_number", "street_name"))
    key_cols = ["line_no", "city", "listing_id"]
    street_number = F.col("street_number")
    street_name = F.col("street_name")
    last_line = F.col("last_line")
    checks = {
        "no_id": (F.col("listing_id").isNull(), F.lit(None)),
        "superseded": (F.col("line_no") < last_line, last_line),
        "half_address": (
            street_number.isNull() != street_name.isNull(),
            F.coalesce(street_number, street_name),
        ),
    }
    issue_structs = [
        F.when(
            condition,
            F.struct(
                F.lit(issue).alias("issue"), detail.cast("string").alias("detail")
            ),
        )
        for issue, (condition, detail) in checks.items()
    ]
    parse_errors = registry.unreadable_cells(df).select(
        *key_cols, F.concat(F.lit("unreadable_"), "column_name"), "cell"
    )
    return (
        with_group_totals(df, ["listing_id"], F.max("line_no").alias("last_line"))
        .select(*key_cols, F.inline(F.array_compact(F.array(*issue_structs))))
        .union(parse_errors)
    )


def registry_merge(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert the search results into the stored registry, preserving manually entered values.

    For an existing listing, only the title, review count and last-seen date are updated from its
    latest sighting. Writes the next version of `merged_registry`; earlier versions are unchanged.
    """
    merged = Datasets(spark, source).merged.select(*LISTING_COLUMNS)
    return Output(spark, output).save("merged_registry", merged)


def registry_merge_changes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return the cell-level changes that a merge makes to the registry.

    Appends any changes not already recorded to the `merge_audit` table.
    """
    data = Datasets(spark, source)
    latest_sightings = pages.latest_sightings(data.sightings)
    changes = checkpointed(registry.get_upsert_changes(data.stored, latest_sightings))
    audit_log = Output(spark, output).log("merge_audit")
    audit_log.write(
        changes.exceptAll(audit_log.read()) if audit_log.exists() else changes
    )
    return changes


def registry_apply_edits(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply manual edits of addresses, coordinates and comments to the merged registry.

    The latest edit of each cell wins, regardless of arrival order. Writes the full registry to
    `edited_registry`, and edits with no matching listing to `quarantine/registry_edits`.
    """
    data = Datasets(spark, source)
    out = Output(spark, output)
    merged = checkpointed(data.merged.select(*LISTING_COLUMNS))
    edits = data.raw("registry_edits")
    unmatched_edits = skew_join(
        edits, merged.select("listing_id"), ["listing_id"], "left_anti"
    )
    out.quarantine(
        "registry_edits",
        unmatched_edits.dropDuplicates(["edit_id"]).select(*edits.columns),
    )
    return out.save("edited_registry", registry.apply_edits(merged, edits)).select(
        "listing_id", "city", *registry.EDITABLE_COLUMNS, "n_edits", "last_edited_at"
    )


def registry_csv_round_trip(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    permit_year: int = DEFAULT_PERMIT_YEAR,
) -> DataFrame:
    """Export the registry as CSV for manual editing, then read it back and return the rows.

    Writes `editable_registry`, sorted by city and then lexicographically by id. `row_no` is the
    row number within each city.
    """
    sorted_df = Datasets(spark, source).stored.orderBy("city", "listing_id")
    csv_df = registry.format_for_csv(sorted_df, permit_year)
    table = Output(spark, output).table("editable_registry")
    export = table.publish(lambda path: write_csv(csv_df, path))

    headers = {name: CSV_HEADERS["registry_rows"][name] for name in LISTING_COLUMNS}
    reloaded_df = registry.typed_cells(
        read_csv(spark, export.path, headers).fillna({"city": ""})
    )
    return with_row_number(
        reloaded_df.select(*LISTING_COLUMNS), ["city"], ["listing_id"], "row_no"
    )


def registry_reconcile_copies(
    spark: SparkSession, base: str, copies: Sequence[str], output: str | None = None
) -> DataFrame:
    """Three-way merge manually edited copies of an export, so none overwrites another's edits.

    `base` is the CSV export, and `copies` are files, folders or globs containing all or part of it.
    Each cell is resolved independently. If all copies that changed it agree, it takes that value,
    even a blank. Otherwise it is a conflict and keeps the base value. Copy order, duplicate copies
    and unmodified copies do not affect the result. A copy of a different revision is rejected.

    Writes the next versions of `reconciled_registry`, with all columns, and of `conflicting_cells`,
    with each copy's value. Rows without an id go to `quarantine/registry_rows`. Unparseable
    numbers and dates are not applied and go to `unreadable_cells`.
    """
    out = Output(spark, output)
    base_rows = read_copies(spark, [base]).filter(registry.has_id())
    deduplicated = last_per_key(base_rows, ["listing_id"], ["copy", "line_no"])
    listings = checkpointed(
        registry.typed_cells(deduplicated).select(*LISTING_COLUMNS, "stamp")
    )
    copy_rows = checkpointed(read_copies(spark, copies))
    _validate_export_base(listings, copy_rows)
    quarantine_lines(copy_rows, out)
    out.save("unreadable_cells", registry.unreadable_cells(copy_rows, "copy"))

    with_revision = copy_rows.withColumn(
        "base_revision", F.when(F.col("stamp").isNotNull(), 0)
    )
    reconciled = reconcile(listings.drop("stamp"), with_revision)
    out.save("conflicting_cells", reconciled.conflicts.drop("kept_value"))
    return out.save("reconciled_registry", reconciled.listings).select(
        "listing_id", "city", *registry.EDITABLE_COLUMNS, "n_changed", "n_conflicts"
    )


def _validate_export_base(base: DataFrame, copy_rows: DataFrame) -> None:
    """Raise if a copy's revision differs from the base's, as stale cells would look like edits."""
    base_stamp = base.agg(F.max("stamp")).first()[0]
    if base_stamp and (
        mismatch := copy_rows.filter(F.trim("stamp") != base_stamp).first()
    ):
        raise ValueError(
            f"{mismatch['copy']} was made from revision {mismatch['stamp']}, not {base_stamp}"
        )


def quarantine_lines(copy_rows: DataFrame, out: Output) -> None:
    """Quarantine the rows of edited copies that have no listing id."""
    out.quarantine(
        "registry_rows", registry.get_rows_without_id(copy_rows).drop("stamp", "absent")
    )


def listing_title_cleanup(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize each listing title to a single line, for exports and labels."""
    clean_title = single_line("title")
    return Datasets(spark, source).stored.select(
        "listing_id",
        clean_title.alias("clean_title"),
        (~clean_title.eqNullSafe(F.col("title"))).alias("changed"),
    )
