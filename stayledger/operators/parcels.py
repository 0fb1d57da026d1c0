"""Match listings to the assessors' parcels and their owners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.algorithms.joins import prefilter_by_bloom_filter, skew_join
from stayledger.functions.addresses import ASSESSOR_ADDRESS_KEYS, street_key
from stayledger.functions.barriers import with_pushdown_barrier
from stayledger.functions.owners import owner_name
from stayledger.functions.text import blank_to_null
from stayledger.operators.registry import get_rental_addresses


def is_whole() -> Column:
    """Return whether a row is a whole parcel rather than a unit within a building."""
    return blank_to_null("unit").isNull()


def get_whole_parcels(parcels: DataFrame) -> DataFrame:
    """Return the whole parcels that listings are matched to, keyed by `ASSESSOR_ADDRESS_KEYS`.

    Units are excluded because a listing's address never includes a unit number.
    """
    return parcels.filter(is_whole()).withColumnRenamed("street_name", "street_key")


def get_rental_parcels(parcels: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the whole parcels at the address of any listing, with `owner_name`.

    Most parcels are not rentals, so a Bloom filter prunes them before the join and owner names
    are normalized after it.
    """
    addresses = get_rental_addresses(listings)
    candidates = prefilter_by_bloom_filter(get_whole_parcels(parcels), addresses)
    matched = skew_join(candidates, addresses, ASSESSOR_ADDRESS_KEYS, "left_semi")
    return matched.select(
        *ASSESSOR_ADDRESS_KEYS,
        "record_id",
        "owner_raw",
        owner_name("owner_raw").alias("owner_name"),
    )


def get_address_owners(parcels: DataFrame, listings: DataFrame) -> DataFrame:
    """Count parcels (`n_parcels`) per rental address and `owner_name`, including null owners."""
    by_owner = get_rental_parcels(parcels, listings).groupBy(
        *ASSESSOR_ADDRESS_KEYS, "owner_name"
    )
    return by_owner.agg(F.count("*").alias("n_parcels"))


def join_by_address(
    listings: DataFrame, records: DataFrame, how: str = "left"
) -> DataFrame:
    """Join listings to records on `ASSESSOR_ADDRESS_KEYS`."""
    keyed_listings = listings.withColumn("street_key", street_key())
    return skew_join(keyed_listings, records, ASSESSOR_ADDRESS_KEYS, how)


def count_parcels_per_owner(parcels: DataFrame, *keys: str) -> DataFrame:
    """Count parcels (`n_parcels`), including units, by `keys` and non-null `owner_name`."""
    # Pre-aggregate by the raw name so that each distinct value is normalized only once.
    raw_counts = (
        parcels.filter(F.col("owner_raw") != "").groupBy(*keys, "owner_raw").count()
    )
    normalized = raw_counts.select(
        "*", with_pushdown_barrier(owner_name=owner_name("owner_raw"))
    )
    return normalized.groupBy(*keys, "owner_name").agg(
        F.sum("count").alias("n_parcels")
    )
