"""Match listings to the cities' yearly lists of approved addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.algorithms.joins import skew_join
from stayledger.functions.addresses import ADDRESS_KEYS

DEFAULT_PERMIT_YEAR = 2023
STATUSES = ("approved", "unapproved", "unknown")


def has_address() -> Column:
    """Whether a raw row's street number and name are both neither null nor empty."""
    return F.coalesce(
        (F.col("street_number") != "") & (F.col("street_name") != ""), F.lit(False)
    )


def get_permitted_addresses(permits: DataFrame, year: int) -> DataFrame:
    """Return the distinct addresses permitted in `year`, with their row count as `n_permits`."""
    year_permits = permits.filter((F.col("permit_year") == year) & has_address())
    return year_permits.groupBy(*ADDRESS_KEYS).agg(F.count("*").alias("n_permits"))


def status() -> Column:
    """`unknown` without a street number, otherwise `approved` or `unapproved`."""
    return (
        F.when(F.col("street_number").isNull(), "unknown")
        .when(F.col("approved"), "approved")
        .otherwise("unapproved")
    )


def status_counts() -> list[Column]:
    """Return the aggregate expressions `n_approved`, `n_unapproved` and `n_unknown`."""
    return [F.count_if(F.col("status") == name).alias(f"n_{name}") for name in STATUSES]


def with_permit_status(
    listings: DataFrame, permitted_addresses: DataFrame
) -> DataFrame:
    """Add `n_permits`, `approved` and `status`, given the output of `get_permitted_addresses`.

    Addresses must match exactly: the join is sensitive to case and whitespace.
    """
    return (
        skew_join(listings, permitted_addresses, ADDRESS_KEYS, "left")
        .fillna({"n_permits": 0})
        .withColumn("approved", F.col("n_permits") > 0)
        .withColumn("status", status())
    )
