"""Parse hosts from saved detail responses and backfill them into the registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.algorithms.ranking import last_per_key
from stayledger.functions.barriers import with_pushdown_barrier
from stayledger.functions.dates import utc_date
from stayledger.functions.documents import parse_json_variant, parse_json_object
from stayledger.functions.text import blank_to_null, encode_base64_unchunked

# Path and partial schema of a detail response, and the ids of the sections that describe the host.
PAGE_PATH = "data.presentation.stayProductDetailPage"
RESPONSE_SCHEMA = """data: struct<presentation: struct<stayProductDetailPage: struct<
    sections: struct<
        sbuiData: struct<sectionConfiguration: struct<root: struct<sections: array<struct<
            sectionId: string,
            loggingData: struct<eventData: struct<pdpContext: struct<hostId: string>>>>>>>>,
        sections: array<struct<
            sectionId: string, section: struct<cardData: struct<name: string>>>>>>>>"""
HOST_ID_SECTION = "HOST_OVERVIEW_DEFAULT"
HOST_NAME_SECTION = "MEET_YOUR_HOST"
# Prefix of the listing id in the key of a detail request.
LOOKUP_KEY_PREFIX = "StayListing:"

HOST_COLUMNS = ("host_id", "host_name")
RESPONSE_ORDER = ("fetched_at", "lookup_id")


def lookup_key(listing_id: Column) -> Column:
    """Return the Base64-encoded key used to request a listing's details."""
    return encode_base64_unchunked(F.concat(F.lit(LOOKUP_KEY_PREFIX), listing_id))


def _first_section(sections: Column, section_id: str) -> Column:
    return F.get(
        F.filter(sections, lambda section: section["sectionId"] == section_id), 0
    )


def parse_details(details: DataFrame) -> DataFrame:
    """Add `host_id`, `host_name` and `status` to each response in a batch or streaming DataFrame.

    The status is `not_json`, `no_detail_page`, `no_sections` (a valid but empty response) or
    `ok`. `body` is retained only for the first two statuses.
    """
    page = F.col(f"response.{PAGE_PATH}")
    content = page["sections"]
    overview = _first_section(
        content.sbuiData.sectionConfiguration.root.sections, HOST_ID_SECTION
    )
    host_card = _first_section(content.sections, HOST_NAME_SECTION)
    status = (
        F.when(content.isNotNull(), "ok")
        .when(page.isNotNull(), "no_sections")
        .when(parse_json_variant("body").isNotNull(), "no_detail_page")
        .otherwise("not_json")
    )
    parsed_columns = with_pushdown_barrier(
        status=status,
        host_id=blank_to_null(overview.loggingData.eventData.pdpContext.hostId),
        host_name=blank_to_null(host_card.section.cardData["name"]),
        body=F.when(page.isNull(), F.col("body")),
    )
    responses = details.withColumn(
        "response", parse_json_object("body", RESPONSE_SCHEMA)
    )
    return responses.select("lookup_id", "listing_id", "fetched_at", parsed_columns)


def get_malformed_responses(parsed: DataFrame) -> DataFrame:
    """Return the responses that aren't JSON or lack the detail page, deduplicated by lookup."""
    malformed = parsed.filter(F.col("status").isin("not_json", "no_detail_page"))
    return malformed.drop(*HOST_COLUMNS).dropDuplicates(["lookup_id"])


def get_usable_responses(parsed: DataFrame) -> DataFrame:
    """Return the responses that have sections, even if none of them identifies the host."""
    return parsed.filter(F.col("status") == "ok").drop("status", "body")


def get_latest_hosts(parsed: DataFrame) -> DataFrame:
    """Return each listing's host from its latest usable response, with no fallback for nulls."""
    latest = last_per_key(get_usable_responses(parsed), ["listing_id"], RESPONSE_ORDER)
    return latest.select("listing_id", "lookup_id", *HOST_COLUMNS)


def build_host_history(parsed: DataFrame) -> DataFrame:
    """Build the history of `get_latest_hosts` as UTC date ranges [`known_from`, `known_until`)."""
    dated = get_usable_responses(parsed).withColumn(
        "known_from", utc_date("fetched_at")
    )
    latest_per_day = last_per_key(dated, ["listing_id", "known_from"], RESPONSE_ORDER)
    next_known_from = F.lead("known_from").over(
        Window.partitionBy("listing_id").orderBy("known_from")
    )
    return latest_per_day.select(
        "listing_id", *HOST_COLUMNS, "known_from", next_known_from.alias("known_until")
    )


def backfill_hosts(
    listings: DataFrame, hosts: DataFrame, is_eligible: Column | None = None
) -> DataFrame:
    """Fill null host ids and names independently, flagging them in `filled_id` and `filled_name`.

    Existing values are never overwritten. If `is_eligible` is given, only matching rows are filled.
    """
    host_lookup = hosts.select("listing_id", F.struct(*HOST_COLUMNS).alias("found"))
    fill_values = (
        F.col("found") if is_eligible is None else F.when(is_eligible, F.col("found"))
    )
    updates = {}
    for name, flag in zip(HOST_COLUMNS, ("filled_id", "filled_name"), strict=True):
        updates[name] = F.coalesce(name, fill_values[name])
        updates[flag] = F.col(name).isNull() & fill_values[name].isNotNull()
    return (
        listings.join(host_lookup, "listing_id", "left")
        .withColumns(updates)
        .drop("found")
    )
