"""Loading, merging and editing the hand-curated registry of listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions import cells
from stayledger.functions.addresses import (
    ASSESSOR_ADDRESS_KEYS,
    has_street_address,
    has_coordinates,
    street_key,
)
from stayledger.functions.dates import utc_date
from stayledger.functions.geo import valid_latitude, valid_longitude
from stayledger.functions.text import blank_to_null, plain_degrees
from stayledger.sources.schemas import CSV_HEADERS

LISTING_COLUMNS = (
    *(
        "listing_id",
        "city",
        "lat",
        "lon",
        "room_type",
        "title",
        "street_number",
        "street_name",
    ),
    *("last_seen", "review_count", "host_id", "host_name", "comments"),
)
# How the cells that are not text are read.
CELL_PARSERS = {
    "lat": cells.read_latitude,
    "lon": cells.read_longitude,
    "last_seen": cells.read_date,
    "review_count": cells.read_count,
}
# A sighting overwrites the first group and fills the second only for a listing that is new.
REFRESHED_COLUMNS = ("title", "review_count", "last_seen")
INSERTED_COLUMNS = ("city", "lat", "lon", "room_type")
EDITABLE_COLUMNS = ("street_number", "street_name", "lat", "lon", "comments")


def has_id() -> Column:
    """Whether a stored row belongs to a listing."""
    return blank_to_null("listing_id").isNotNull()


def get_rows_without_id(rows: DataFrame) -> DataFrame:
    """The stored rows that belong to no listing."""
    return rows.filter(~has_id())


def unreadable_cells(rows: DataFrame, found_by: str = "line_no") -> DataFrame:
    """One row per non-empty cell that doesn't fit its column's type, with the column `found_by`."""
    rejected = [
        F.when(read(F.col(name)).isNull(), blank_to_null(name)).alias(name)
        for name, read in CELL_PARSERS.items()
    ]
    place = [found_by, "city", "listing_id"]
    by_cell = rows.select(*place, *rejected).unpivot(place, None, "column_name", "cell")
    return by_cell.filter(F.col("cell").isNotNull())


def typed_cells(rows: DataFrame) -> DataFrame:
    """Give the text cells their types; empty and unreadable cells become null."""
    names = (name for name in LISTING_COLUMNS if name not in ("listing_id", "city"))
    return rows.withColumns(
        {name: CELL_PARSERS.get(name, blank_to_null)(F.col(name)) for name in names}
    )


def load_listings(rows: DataFrame) -> DataFrame:
    """One typed row per listing, taken whole from its last line, with its number of lines."""
    # Line numbers are unique, so cells can be picked one by one, and unused ones are never read.
    last_cells = [F.max_by(name, "line_no").alias(name) for name in LISTING_COLUMNS[1:]]
    by_listing = rows.filter(has_id()).groupBy("listing_id")
    return typed_cells(by_listing.agg(*last_cells, F.count("*").alias("n_rows")))


def upsert_sightings(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert one sighting per listing into the registry, keeping all that was entered by hand.

    Nothing is deleted. Which side a cell comes from depends only on which sides have the listing,
    so a fresh null erases a review count and a stored null stays. Further columns of `stored`
    pass through, and `is_new` marks the inserted rows.
    """
    seen = fresh.withColumnRenamed("run_date", "last_seen").select(
        "listing_id", F.struct(*REFRESHED_COLUMNS, *INSERTED_COLUMNS).alias("fresh")
    )
    is_seen = F.col("fresh").isNotNull()
    is_new = F.col("is_stored").isNull()

    def taken_if(condition: Column, names: tuple[str, ...]) -> dict[str, Column]:
        return {
            n: F.when(condition, F.col("fresh")[n]).otherwise(F.col(n)) for n in names
        }

    return (
        stored.withColumn("is_stored", F.lit(True))
        .join(seen, "listing_id", "full")
        .withColumns(
            {
                **taken_if(is_seen, REFRESHED_COLUMNS),
                **taken_if(is_new, INSERTED_COLUMNS),
                "is_new": is_new,
            }
        )
        .drop("fresh", "is_stored")
    )


def get_upsert_changes(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """One row per refreshed cell that `merge_sightings` changes, with both values as text."""
    merged = upsert_sightings(
        stored.withColumn("old", F.struct(*REFRESHED_COLUMNS)), fresh
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(F.col("is_new"), "insert").otherwise("update").alias("change"),
            F.col("old")[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in REFRESHED_COLUMNS
    ]
    by_cell = merged.select("listing_id", F.inline(F.array(*comparisons)))
    return by_cell.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def apply_edits(listings: DataFrame, edits: DataFrame) -> DataFrame:
    """Give each editable cell the value of its latest edit; add `n_edits` and `last_edited_at`.

    In an edit, null leaves a cell alone and empty text clears it. Impossible coordinates count as
    null. Edits of unknown listings are ignored.
    """
    coordinates = {
        "lat": valid_latitude(F.col("lat")),
        "lon": valid_longitude(F.col("lon")),
    }
    proposed = {name: coordinates.get(name, F.col(name)) for name in EDITABLE_COLUMNS}
    latest_values = [
        F.max_by(
            value, F.when(value.isNotNull(), F.struct("edited_at", "edit_id"))
        ).alias(name)
        for name, value in proposed.items()
    ]
    per_listing = (
        edits.dropDuplicates(["edit_id"])
        .groupBy("listing_id")
        .agg(
            F.struct(*latest_values).alias("edit"),
            F.count("*").alias("n_edits"),
            F.max("edited_at").alias("last_edited_at"),
        )
    )
    edited = {name: F.coalesce(F.col("edit")[name], name) for name in proposed}
    edited |= {
        name: blank_to_null(edited[name]) for name in edited if name not in coordinates
    }
    return (
        listings.join(per_listing, "listing_id", "left")
        .withColumns(edited)
        .fillna({"n_edits": 0})
        .drop("edit")
    )


def addresses_as_of(
    presence: DataFrame, stored: DataFrame, edits: DataFrame
) -> DataFrame:
    """Add the street number and name that each `listing_id` was known by on its `run_date`.

    Edits up to that UTC day apply as in `apply_edits`. They are first reduced to one row per day,
    so the calendar bounds the window.
    """
    parts = ("street_number", "street_name")
    latest = [
        F.max_by(
            part, F.when(F.col(part).isNotNull(), F.struct("edited_at", "edit_id"))
        )
        for part in parts
    ]
    daily = edits.groupBy("listing_id", utc_date("edited_at")).agg(*latest)
    events = presence.withColumn("is_run", F.lit(True)).unionByName(
        daily.toDF("listing_id", "run_date", *parts), allowMissingColumns=True
    )
    so_far = Window.partitionBy("listing_id").orderBy("run_date")
    at_first = stored.select("listing_id", F.struct(*parts).alias("stored"))
    return (
        events.withColumns(
            {part: F.last(part, ignorenulls=True).over(so_far) for part in parts}
        )
        .filter("is_run")
        .join(at_first, "listing_id", "left")
        .withColumns(
            {part: blank_to_null(F.coalesce(part, f"stored.{part}")) for part in parts}
        )
        .drop("is_run", "stored")
    )


def get_rental_addresses(listings: DataFrame) -> DataFrame:
    """The distinct addresses of the listings, in the form that assessors' records match."""
    return (
        listings.filter(has_street_address())
        .select("city", "street_number", street_key())
        .distinct()
    )


def get_address_points(listings: DataFrame) -> DataFrame:
    """The addresses of located listings, each at the point of its smallest listing id as text."""
    return (
        listings.filter(has_street_address() & has_coordinates())
        .groupBy("city", "street_number", street_key())
        .agg(F.min_by(F.struct("lat", "lon"), "listing_id").alias("point"))
        .select(*ASSESSOR_ADDRESS_KEYS, "point.*")
    )


def format_for_csv(registry: DataFrame, permit_year: int) -> DataFrame:
    """The registry as text under its 16 CSV headers and `city`; absent columns are left empty."""

    def cell(name: str) -> Column:
        if name not in registry.columns:
            return F.lit(None).cast("string")
        return (
            plain_degrees(F.col(name))
            if name in ("lat", "lon")
            else F.col(name).cast("string")
        )

    headers = CSV_HEADERS["registry_rows"]
    return registry.select(
        *(
            cell(name).alias(header.format(year=permit_year))
            for name, header in headers.items()
        )
    )
