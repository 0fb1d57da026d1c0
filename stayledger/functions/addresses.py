"""Address join keys, address normalization and predicates on a listing's location fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayledger.functions.barriers import evaluate_once
from stayledger.functions.text import blank_to_null, lookup_value

# Permit lists are joined on the raw address.
ADDRESS_KEYS = ("city", "street_number", "street_name")
# Assessor records have uppercase street names, so they are joined on `street_key`.
ASSESSOR_ADDRESS_KEYS = ("city", "street_number", "street_key")

# Spelled-out street suffixes and their postal abbreviations.
STREET_SUFFIX_ABBREVIATIONS = {
    "AVENUE": "AVE",
    "BOULEVARD": "BLVD",
    "COURT": "CT",
    "DRIVE": "DR",
    "LANE": "LN",
    "ROAD": "RD",
    "STREET": "ST",
    "TERRACE": "TER",
}


def has_street_address() -> Column:
    """Whether a row has both a street number and a street name."""
    return F.col("street_number").isNotNull() & F.col("street_name").isNotNull()


def has_coordinates() -> Column:
    """Return whether a row has both a latitude and a longitude."""
    return F.col("lat").isNotNull() & F.col("lon").isNotNull()


def street_key() -> Column:
    """Return the join key for assessor records: the street name, uppercased but not trimmed."""
    return F.upper("street_name").alias("street_key")


def normalize_text(text: Column | str) -> Column:
    """Uppercase text and remove periods and extra spaces; return null if the result is empty."""
    without_periods = F.replace(F.upper(text), F.lit("."), F.lit(""))
    return blank_to_null(F.trim(F.regexp_replace(without_periods, " {2,}", " ")))


def tidy_street_name(name: Column | str) -> Column:
    """Apply `normalize_text` and abbreviate a spelled-out street suffix."""

    def abbreviate_suffix(normalized: Column) -> Column:
        last_word = F.substring_index(normalized, " ", -1)
        prefix = F.left(normalized, F.length(normalized) - F.length(last_word))
        return F.concat(
            prefix,
            F.coalesce(lookup_value(last_word, STREET_SUFFIX_ABBREVIATIONS), last_word),
        )

    return evaluate_once(normalize_text(name), abbreviate_suffix)


def house_number(street_number: Column | str) -> Column:
    """The number that a street number starts with: 412 for `412A` or `412-414`."""
    return blank_to_null(
        F.regexp_extract(street_number, r"^ *(\d{1,9})(?!\d)", 1)
    ).cast("double")
