"""Time travel and undo jobs over the registry history that refreshes write to an output folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.operators import revisions
from stayledger.operators.permits import DEFAULT_PERMIT_YEAR
from stayledger.operators.registry import LISTING_COLUMNS, format_for_csv
from stayledger.session import prepare_session
from stayledger.sources.csv_files import write_csv
from stayledger.sources.outputs import Output
from stayledger.sources.saved_registry import RegistryStore
from stayledger.sources.schemas import CSV_HEADERS, REVISION_HEADER


def registry_at_revision(
    spark: SparkSession, output: str, *, revision: int
) -> DataFrame:
    """Reconstruct the listings as of an earlier revision; revision 0 is the initial load.

    Reads only the latest version of `registry` and the `registry_history` log, so it works even if
    older versions have expired. Approval, owners and counts have no history and are omitted.
    """
    store = _load_registry_with_revision(spark, output, revision)
    return revisions.listings_as_of_revision(
        store.listings(), store.history(), revision
    )


def registry_undo_edits(
    spark: SparkSession, output: str, *, revision: int, origins: Sequence[str] = ()
) -> DataFrame:
    """Generate a CSV copy that reverts a revision's manual edits, optionally filtered by file.

    `origins` names the files as recorded in the history, where an identical edit from several files
    is attributed to the first by name. The registry itself is not modified: the copy is written to
    `undoing_copy`, to be reviewed and passed to a refresh like any other copy. Cells that have since
    changed again are left unchanged, and an inserted listing is cleared but not deleted.

    Returns the edits, with `is_undone` flagging those the copy reverts, and saves them as
    `undone_edits`. An origin with no edits in that revision is likely a mistake and raises ValueError.
    """
    store = _load_registry_with_revision(spark, output, revision)
    origin_filter = F.col("origin").isin(*origins) if origins else F.lit(True)
    if origins:
        logged_edits = store.history().filter(
            (F.col("revision") == revision) & origin_filter
        )
        found_origins = {
            row.origin for row in logged_edits.select("origin").distinct().collect()
        }
        if unknown_origins := sorted(set(origins) - found_origins):
            raise ValueError(
                f"Revision {revision} has no edit from {', '.join(unknown_origins)}"
            )
    edits = revisions.get_edits_to_undo(store.history(), revision, origin_filter)
    edits = store.out.save("undone_edits", edits)

    listings = revisions.restore_old_values(
        store.listings(), edits.filter("is_undone"), "inner"
    )
    headers = (CSV_HEADERS["registry_rows"][name] for name in LISTING_COLUMNS)
    csv_df = format_for_csv(listings.orderBy("listing_id"), DEFAULT_PERMIT_YEAR)
    with_revision = csv_df.select(*headers, F.lit(store.stamp).alias(REVISION_HEADER))
    store.out.table("undoing_copy").publish(lambda path: write_csv(with_revision, path))
    return edits


def _load_registry_with_revision(
    spark: SparkSession, output: str, revision: int
) -> RegistryStore:
    prepare_session(spark)
    store = RegistryStore(Output(spark, output))
    if not store.table.exists():
        raise FileNotFoundError(f"No refresh has saved a registry in {output}")
    if not 0 <= revision <= store.revision:
        raise ValueError(
            f"The registry has revisions 0 to {store.revision}, not {revision}"
        )
    return store
