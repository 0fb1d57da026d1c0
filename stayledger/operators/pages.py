"""Validate saved search responses and flatten them into listing sightings."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.algorithms.ranking import last_per_key
from stayledger.functions.barriers import with_pushdown_barrier
from stayledger.functions.documents import (
    as_number,
    parse_json_variant,
    parse_json_strict,
)
from stayledger.functions.geo import valid_latitude, valid_longitude
from stayledger.functions.text import blank_to_null

# Path and partial schema of a search response, covering only the fields that are read.
RESULTS_PATH = "data.presentation.staysSearch.results"
RESPONSE_SCHEMA = """data: struct<presentation: struct<staysSearch: struct<results: struct<
    searchResults: array<struct<listing: struct<
        id: {text}, city: {text}, name: {text}, roomTypeCategory: {text},
        coordinate: struct<latitude: {number}, longitude: {number}>,
        avgRatingLocalized: string>>>,
    paginationInfo: struct<nextPageCursor: string>>>>>"""
# Captures the review count in a rating such as `4.85 (12)`.
REVIEW_COUNT_PATTERN = r"\((\d{1,18})\)\z"

ADVERTISED_COLUMNS = ("lat", "lon", "room_type", "title", "review_count")
SIGHTING_COLUMNS = (
    *(
        "fetch_id",
        "pos",
        "run_date",
        "area_id",
        "city",
        "tile_idx",
        "page_no",
        "listing_id",
    ),
    *ADVERTISED_COLUMNS,
)
# Sort order for deduplicating a listing's sightings; the last row is kept.
SIGHTING_ORDER = ("run_date", "area_id", "tile_idx", "page_no", "fetch_id", "pos")


def review_count(rating: Column) -> Column:
    """Extract the trailing count in parentheses from a rating; null for `New` or `4.8 (1,204)`."""
    return blank_to_null(F.regexp_extract(rating, REVIEW_COUNT_PATTERN, 1)).cast("long")


def is_valid_page() -> Column:
    """Return whether a parsed page passed validation."""
    return F.col("status") == "ok"


def _matches_page_city(listing: Column) -> Column:
    return listing["city"].try_cast("string") == F.col("city")


def _has_missing_field(result: Column) -> Column:
    """Return whether a required field is null. For a VARIANT field, null means a missing key."""
    listing = result["listing"]
    has_null_field = (
        listing["id"].isNull()
        | listing["name"].isNull()
        | listing["roomTypeCategory"].isNull()
        | listing["coordinate"]["latitude"].isNull()
        | listing["coordinate"]["longitude"].isNull()
    )
    return listing.isNotNull() & (
        listing["city"].isNull() | (has_null_field & _matches_page_city(listing))
    )


def _extract_city_listings(
    results: Column, number: Callable[[Column], Column]
) -> Column:
    def flatten_result(result: Column, pos: Column) -> Column:
        listing = result["listing"]
        fields = F.struct(
            pos.alias("pos"),
            listing["id"].try_cast("string").alias("listing_id"),
            number(listing["coordinate"]["latitude"]).alias("lat"),
            number(listing["coordinate"]["longitude"]).alias("lon"),
            listing["roomTypeCategory"].try_cast("string").alias("room_type"),
            listing["name"].try_cast("string").alias("title"),
            listing["avgRatingLocalized"].alias("rating"),
        )
        return F.when(_matches_page_city(listing), fields)

    return F.array_compact(F.transform(results, flatten_result))


@cache
def _parsing_steps() -> tuple[dict[str, Column], ...]:
    """Return the ordered `withColumns` steps that derive `status` from `body`.

    Results are parsed with a typed schema (`typed`), then reparsed as VARIANT (`raw`) if that
    fails or leaves a required field null.
    """
    typed_schema = RESPONSE_SCHEMA.format(text="string", number="double")
    variant_schema = RESPONSE_SCHEMA.format(text="variant", number="variant")
    typed_results = F.col("typed.searchResults")
    raw_results = F.col("raw.searchResults")
    needs_fallback = typed_results.isNull() | F.exists(
        typed_results, _has_missing_field
    )
    content_columns = {
        "n_results": F.coalesce(F.array_size(typed_results), F.array_size(raw_results)),
        "next_cursor": F.coalesce("typed.paginationInfo", "raw.paginationInfo")[
            "nextPageCursor"
        ],
        "listings": F.coalesce(
            _extract_city_listings(typed_results, lambda number: number),
            _extract_city_listings(raw_results, as_number),
        ),
    }
    status = (
        F.when(F.col("n_results").isNull() & F.col("document").isNull(), "not_json")
        .when(F.col("n_results").isNull(), "no_results")
        .when(F.exists(raw_results, _has_missing_field), "missing_key")
        .when(
            F.exists("listings", lambda row: blank_to_null(row["listing_id"]).isNull()),
            "no_id",
        )
        .otherwise("ok")
    )
    return (
        {"typed": parse_json_strict("body", typed_schema)},
        {"typed": F.col(f"typed.{RESULTS_PATH}")},
        {"document": F.when(needs_fallback, parse_json_variant("body"))},
        {"raw": F.try_variant_get("document", "$", f"struct<{variant_schema}>")},
        {"raw": F.col(f"raw.{RESULTS_PATH}")},
        content_columns,
        {"status": status},
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse and validate each search page in a batch or streaming DataFrame.

    Adds `status`, `n_results` and, for valid pages, `next_cursor` and the array `listings` of
    results in the searched city. Only invalid pages retain `body`, to avoid shuffling raw text.
    The status is the first that applies:

    - `not_json`: the body is not exactly one JSON value.
    - `no_results`: it has no array of search results.
    - `missing_key`: a listing has no city key, or is in the searched city and lacks a required key.
    - `no_id`: a listing in the searched city has a null or empty id.
    - `ok`.
    """
    parsed_columns = with_pushdown_barrier(
        body=F.when(~is_valid_page(), F.col("body")),
        status=F.col("status"),
        n_results=F.col("n_results"),
        next_cursor=F.when(is_valid_page(), F.col("next_cursor")),
        listings=F.when(is_valid_page(), F.col("listings")),
    )
    metadata_columns = (name for name in pages.columns if name != "body")
    parsed = reduce(lambda df, step: df.withColumns(step), _parsing_steps(), pages)
    return parsed.select(*metadata_columns, parsed_columns)


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by `fetch_id`. This shuffles, so use it only where row counts matter."""
    return pages.dropDuplicates(["fetch_id"])


def get_invalid_pages(parsed: DataFrame) -> DataFrame:
    """Return the deduplicated pages that failed validation, with their raw body and status."""
    return deduplicate_pages(
        parsed.filter(~is_valid_page()).drop("listings", "next_cursor")
    )


def sightings(parsed: DataFrame, *page_columns: str) -> DataFrame:
    """Explode valid pages into one typed row per result in the searched city."""
    return (
        parsed.select("*", F.inline("listings"))
        .withColumns(
            {
                "lat": valid_latitude(F.col("lat")),
                "lon": valid_longitude(F.col("lon")),
                "room_type": blank_to_null("room_type"),
                "title": blank_to_null("title"),
                "review_count": review_count(F.col("rating")),
            }
        )
        .select(*SIGHTING_COLUMNS, *page_columns)
    )


def snapshots(sightings_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per run and listing, with `n_sightings` and the last sighting's `columns`."""
    last_sighting = F.max_by(F.struct(*columns), F.struct(*SIGHTING_ORDER[1:])).alias(
        "last"
    )
    aggregated = sightings_df.groupBy("listing_id", "run_date").agg(
        last_sighting, F.count("*").alias("n_sightings")
    )
    return aggregated.select("run_date", "listing_id", "last.*", "n_sightings")


def latest_sightings(sightings_df: DataFrame) -> DataFrame:
    """Return each listing's last sighting from the latest run in which it appeared."""
    return last_per_key(sightings_df, ["listing_id"], SIGHTING_ORDER)
