"""Cell-level three-way merge of manually edited copies into the registry.

A copy is a snapshot of all cells at the time it was made, so a cell that differs from the registry
is either edited or stale. The change history distinguishes the two: reverting the changes that a
copy has not seen gives its merge base, and only differences from that base are edits.

Cells are compared and stored as canonical strings, which are equal exactly when the values are.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.algorithms.joins import skew_join
from stayledger.algorithms.ranking import last_per_key
from stayledger.functions.text import blank_to_null, lookup_value, plain_degrees
from stayledger.operators.registry import (
    CELL_PARSERS,
    LISTING_COLUMNS,
    has_id,
    typed_cells,
)
from stayledger.session import checkpointed

CELL_COLUMNS = LISTING_COLUMNS[1:]
CELL_KEY = ["listing_id", "column_name"]
# The `origin` of changes that come from search results and host lookups.
CRAWL_ORIGIN = "crawl"


class ReconciliationResult(NamedTuple):
    """The result of a merge.

    Attributes:
        listings: One row per listing, with the cell counts `n_changed` and `n_conflicts`.
        changes: `listing_id`, `column_name`, `old_value`, `new_value` and the copy as `origin`.
        conflicts: For each conflicting cell and each `copy` that edited it: the `base_value` that
            the copy started from, the copy's `value`, and the registry's `kept_value`.
    """

    listings: DataFrame
    changes: DataFrame
    conflicts: DataFrame


def reconcile(
    listings: DataFrame, lines: DataFrame, history: DataFrame | None = None
) -> ReconciliationResult:
    """Merge the `lines` of any number of copies into `listings`.

    Each line has the registry's cells as strings, its `copy` and `line_no`, the columns `absent`
    from that copy, and the `base_revision` it was exported from, if known. `history` holds earlier
    changes with their `revision`; without it, `listings` is the merge base of every copy.

    If all edits of a cell agree, it takes that value, even null. If they differ, or if someone else
    has edited the cell since the copy was made, it is a conflict and is left unchanged. An edit
    always takes precedence over a crawled value. Missing lines, absent columns and unparseable
    cells change nothing, lines without an id are ignored, and an unknown id is inserted. The order
    of the copies and duplicate copies do not affect the result. `listings` is read twice.
    """
    lines = _get_effective_lines(lines)
    edits = _diff_against_registry(lines, listings)
    if history is None:
        edits = edits.withColumns(
            {"base_value": F.col("kept_value"), "is_late": F.lit(False)}
        )
    else:
        edits = _diff_against_base(
            edits, _infer_seen_changes(_parse_line_cells(lines), history), history
        )
    conflict_columns = [*CELL_KEY, "copy", "base_value", "value", "kept_value"]
    edits = checkpointed(edits.select(*conflict_columns, "is_late").distinct())

    # Wrap the value in a struct so that min, max and the comparison treat null as a regular value.
    has_conflicting_values = F.min(F.struct("value")) != F.max(F.struct("value"))
    resolutions = edits.groupBy(*CELL_KEY).agg(
        F.min("kept_value").alias("old_value"),
        F.min("value").alias("new_value"),
        F.min("copy").alias("origin"),
        (has_conflicting_values | F.max("is_late")).alias("is_conflict"),
    )
    conflicts = skew_join(
        edits, resolutions.filter("is_conflict"), CELL_KEY, "left_semi"
    )
    # A new listing with a conflict on its city is still inserted, with an empty string as the city.
    changes = (
        resolutions.filter(~F.col("is_conflict") | is_insertion())
        .withColumn(
            "new_value", F.when(F.col("is_conflict"), "").otherwise(F.col("new_value"))
        )
        .drop("is_conflict")
    )
    return ReconciliationResult(
        _apply_resolutions(listings, resolutions),
        changes,
        conflicts.select(*conflict_columns),
    )


def cells_as_strings(struct_col: str | None = None) -> Column:
    """Return the cells of a listing, or of `struct_col`, as strings in `CELL_COLUMNS` order."""
    cells = {
        name: F.col(struct_col)[name] if struct_col else F.col(name)
        for name in CELL_COLUMNS
    }
    # Adding zero normalizes -0.0 to 0.0.
    coordinates = {name: plain_degrees(cells[name] + 0.0) for name in ("lat", "lon")}
    return F.array(
        *(coordinates.get(name, cell.cast("string")) for name, cell in cells.items())
    )


def get_crawl_changes(listings: DataFrame, before_col: str) -> DataFrame:
    """Return a change for each cell that differs from the `cells_as_strings` in `before_col`."""
    before_and_after = listings.select(
        "listing_id", before_col, cells_as_strings().alias("cells")
    )
    exploded = _explode_cells(
        before_and_after, ["listing_id"], old_value=before_col, new_value="cells"
    )
    is_changed = ~F.col("old_value").eqNullSafe(F.col("new_value"))
    return exploded.filter(is_changed).withColumn("origin", F.lit(CRAWL_ORIGIN))


def change_order() -> Column:
    """Return the history's sort key. Within a revision, manual edits sort before crawl changes."""
    return F.struct("revision", F.col("origin") == CRAWL_ORIGIN)


def is_insertion() -> Column:
    """Return whether a change inserted its listing, given that registry cities are never null."""
    return (F.col("column_name") == "city") & F.col("old_value").isNull()


def overwrite_cells(listings: DataFrame, updates_col: str) -> DataFrame:
    """Overwrite cells with the string values in the map column `updates_col`, then drop it."""

    def updated_cell(name: str) -> Column:
        new_value = F.col(updates_col)[name].cast(listings.schema[name].dataType)
        return F.when(F.map_contains_key(updates_col, name), new_value).otherwise(
            F.col(name)
        )

    return listings.withColumns(
        {name: updated_cell(name) for name in CELL_COLUMNS}
    ).drop(updates_col)


def _explode_cells(df: DataFrame, keys: list[str], **array_cols: str) -> DataFrame:
    """Explode to one row per cell, with `column_name` and its element of each of `array_cols`."""
    indexed_names = F.posexplode(F.array(*map(F.lit, CELL_COLUMNS))).alias(
        "place", "column_name"
    )
    elements = (
        F.get(array_col, F.col("place")).alias(name)
        for name, array_col in array_cols.items()
    )
    return df.select("*", indexed_names).select(*keys, "column_name", *elements)


def _get_effective_lines(lines: DataFrame) -> DataFrame:
    """Return the lines to merge for each copy and listing.

    An export can repeat a listing in identical lines, so an edit in any of them counts. In other
    files, only the last line for each listing is kept.
    """
    metadata_columns = ["copy", "line_no", "base_revision", "absent"]
    lines = lines.filter(has_id()).select(*metadata_columns, *LISTING_COLUMNS)
    is_exported = F.col("base_revision").isNotNull()
    last_lines = last_per_key(
        lines.filter(~is_exported), ["copy", "listing_id"], ["line_no"]
    )
    return lines.filter(is_exported).unionByName(last_lines).drop("line_no")


def _parse_line_cells(lines: DataFrame) -> DataFrame:
    """Parse each line into `cells`, with `stated` flagging those that are present and valid."""

    def is_present_and_valid(name: str) -> Column:
        is_present = ~F.array_contains("absent", name)
        if name not in CELL_PARSERS:
            return is_present
        is_parseable = CELL_PARSERS[name](F.col(name)).isNotNull()
        return is_present & (blank_to_null(name).isNull() | is_parseable)

    flagged = lines.withColumn(
        "stated", F.array(*map(is_present_and_valid, CELL_COLUMNS))
    )
    return (
        typed_cells(flagged)
        .withColumn("cells", cells_as_strings())
        .drop("absent", *CELL_COLUMNS)
    )


def _diff_against_registry(lines: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the cells whose `value` in a copy differs from the registry's `kept_value`.

    Most lines match the registry exactly, so they are filtered out before parsing.
    """
    registry_cells = listings.select("listing_id", cells_as_strings().alias("kept"))
    changed_lines = _parse_line_cells(
        skew_join(lines, registry_cells, ["listing_id"], "left")
        .filter(~F.array(*CELL_COLUMNS).eqNullSafe(F.col("kept")))
        .withColumn("is_new", F.col("kept").isNull())
    )
    keys = ["copy", "listing_id", "base_revision", "is_new"]
    return (
        _explode_cells(
            changed_lines, keys, value="cells", kept_value="kept", is_stated="stated"
        )
        .filter(F.col("is_stated") | F.col("is_new"))
        .filter(~F.col("value").eqNullSafe(F.col("kept_value")))
        .drop("is_stated", "is_new")
    )


def _infer_seen_changes(parsed_lines: DataFrame, history: DataFrame) -> DataFrame:
    """Infer which changesets (`revision`, `origin`) each `copy` with an unknown base has seen.

    A copy has seen a changeset if it contains more of its new values than its old ones. A new value
    that the cell also held earlier is ambiguous and gets no vote. An inconclusive changeset counts
    as unseen, so its changes are preserved.
    """
    cell_index = lookup_value(
        F.col("column_name"), {name: i for i, name in enumerate(CELL_COLUMNS)}
    )
    value = F.get("cells", cell_index)
    matches_old, matches_new = (
        value.eqNullSafe(F.col(name)) for name in ("old_value", "new_value")
    )
    cumulative_window = Window.partitionBy("copy", *CELL_KEY).orderBy(change_order())
    vote = F.when(F.col("is_old"), -1).when(
        F.col("is_new") & ~F.max("is_old").over(cumulative_window), 1
    )
    return (
        skew_join(
            parsed_lines.filter(F.col("base_revision").isNull()),
            history,
            ["listing_id"],
        )
        .filter(F.get("stated", cell_index) & (matches_old | matches_new))
        .select(
            "copy",
            *CELL_KEY,
            "revision",
            "origin",
            matches_old.alias("is_old"),
            matches_new.alias("is_new"),
        )
        .withColumn("vote", vote)
        .groupBy("copy", "revision", "origin")
        .agg((F.sum("vote") > 0).alias("is_recognized"))
    )


def _diff_against_base(
    differences: DataFrame, seen_changes: DataFrame, history: DataFrame
) -> DataFrame:
    """Keep the differences that are edits, adding `base_value` and `is_late` (concurrent edit).

    A value that an unseen change replaced is stale: it is the base value or was already merged.
    """
    is_seen = F.coalesce(
        F.col("revision") <= F.col("base_revision"), "is_recognized", F.lit(False)
    )
    is_unseen = F.col("revision").isNotNull() & ~is_seen
    unseen_order = F.when(is_unseen, change_order())
    with_history = skew_join(differences, history, CELL_KEY, "left")
    base_value = F.when(F.col("last_origin").isNull(), F.col("kept_value")).otherwise(
        F.col("oldest")
    )
    has_concurrent_edit = (
        F.col("last_origin") != CRAWL_ORIGIN
    ) & ~base_value.eqNullSafe(F.col("kept_value"))
    return (
        skew_join(with_history, seen_changes, ["copy", "revision", "origin"], "left")
        .groupBy(*differences.columns)
        .agg(
            F.max(is_unseen & F.col("value").eqNullSafe(F.col("old_value"))).alias(
                "is_outdated"
            ),
            F.min_by("old_value", unseen_order).alias("oldest"),
            F.max_by("origin", unseen_order).alias("last_origin"),
        )
        .filter(~F.col("is_outdated"))
        .withColumns({"base_value": base_value, "is_late": has_concurrent_edit})
    )


def _apply_resolutions(listings: DataFrame, resolutions: DataFrame) -> DataFrame:
    is_conflict = F.col("is_conflict")
    accepted_edits = F.collect_list(
        F.when(~is_conflict, F.struct("column_name", "new_value"))
    )
    listing_updates = resolutions.groupBy("listing_id").agg(
        F.map_from_entries(accepted_edits).alias("accepted"),
        F.count_if(~is_conflict).cast("int").alias("n_changed"),
        F.count_if(is_conflict).cast("int").alias("n_conflicts"),
    )
    merged = overwrite_cells(
        listings.join(listing_updates, "listing_id", "full"), "accepted"
    )
    return merged.fillna({"city": "", "n_changed": 0, "n_conflicts": 0})
