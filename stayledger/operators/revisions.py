"""Point-in-time reads and rollbacks using the registry's cell-level change history.

Both operations partially aggregate the history to one row per cell within each task, so a cell may
change any number of times, and a listing never has more rows than the registry has columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.operators.reconciliation import (
    CELL_KEY,
    CRAWL_ORIGIN,
    change_order,
    is_insertion,
    overwrite_cells,
)


def listings_as_of_revision(
    listings: DataFrame, history: DataFrame, revision: int
) -> DataFrame:
    """Roll `listings` back to their state after `revision`, dropping those inserted since."""
    later_changes = history.filter(F.col("revision") > revision)
    old_values = later_changes.groupBy(*CELL_KEY).agg(
        F.min_by("old_value", change_order()).alias("old_value")
    )
    return restore_old_values(listings, old_values, "left").filter(
        F.col("city").isNotNull()
    )


def get_edits_to_undo(
    history: DataFrame, revision: int, is_selected: Column
) -> DataFrame:
    """Return the selected manual edits of `revision`, with `origin`, `old_value` and `new_value`.

    `is_undone` is false if the cell has changed again since, so later changes are not overwritten.
    Inserts are excluded because the registry never deletes a listing.
    """
    is_manual_edit = (
        (F.col("revision") == revision)
        & (F.col("origin") != CRAWL_ORIGIN)
        & ~is_insertion()
    )
    edit = F.when(
        is_manual_edit & is_selected, F.struct("origin", "old_value", "new_value")
    )
    is_latest_change = F.max_by(edit.isNotNull(), change_order())
    return (
        history.filter(F.col("revision") >= revision)
        .groupBy(*CELL_KEY)
        .agg(F.max(edit).alias("edit"), is_latest_change.alias("is_undone"))
        .filter(F.col("edit").isNotNull())
        .select(*CELL_KEY, "edit.*", "is_undone")
    )


def restore_old_values(listings: DataFrame, changes: DataFrame, how: str) -> DataFrame:
    """Restore the `old_value` of each cell in `changes`. An inner join keeps only affected listings."""
    value_map = F.map_from_entries(F.collect_list(F.struct("column_name", "old_value")))
    per_listing = changes.groupBy("listing_id").agg(value_map.alias("old_values"))
    return overwrite_cells(listings.join(per_listing, "listing_id", how), "old_values")
