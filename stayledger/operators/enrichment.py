"""Registry enrichment with permit approval, parcel owners and portfolio sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.algorithms.joins import skew_join
from stayledger.functions.addresses import ADDRESS_KEYS
from stayledger.operators.parcels import get_address_owners, join_by_address
from stayledger.operators.permits import get_permitted_addresses, with_permit_status
from stayledger.session import checkpointed

REGISTRY_COLUMNS = (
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
    *("approved", "last_seen", "review_count", "host_id", "host_name", "owner_name"),
    *("count_by_host_id", "count_by_owner_name", "comments"),
)


def enrich_listings(
    listings: DataFrame, permits: DataFrame, parcels: DataFrame, permit_year: int
) -> DataFrame:
    """Return the full registry with the four derived columns that every refresh recomputes.

    A listing appears once per combination of a matching permit row and a matching parcel, and
    the counts by host and owner include these duplicates. The enrichment runs on the key columns
    only, tracking the fan-out as counts, and is then joined to the remaining columns once.
    `listings` is read three times.
    """
    listing_keys = listings.select("listing_id", *ADDRESS_KEYS, "host_id")
    with_status = with_permit_status(
        listing_keys, get_permitted_addresses(permits, permit_year)
    )
    fanout_columns = {
        name: F.greatest(name, F.lit(1)) for name in ("n_permits", "n_parcels")
    }
    with_owners = join_by_address(
        with_status, get_address_owners(parcels, listing_keys)
    ).withColumns(fanout_columns)
    weighted = checkpointed(
        with_owners.select(
            "listing_id", "host_id", "owner_name", "approved", *fanout_columns
        )
    )

    with_counts = weighted
    n_copies = F.col("n_permits") * F.col("n_parcels")
    for key in ("host_id", "owner_name"):
        group_counts = weighted.groupBy(key).agg(
            F.sum(n_copies).alias(f"count_by_{key}")
        )
        with_counts = skew_join(with_counts, group_counts, [key], "left").select(
            *with_counts.columns, group_counts[1]
        )
    enriched = listings.join(with_counts.drop("host_id"), "listing_id")
    for column in fanout_columns:
        enriched = enriched.withColumn(column, F.explode(F.sequence(F.lit(1), column)))
    return enriched.select(*REGISTRY_COLUMNS)
