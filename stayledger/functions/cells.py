"""Strict parsers for manually entered cells. Outer spaces are ignored; invalid values are null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayledger.functions.geo import valid_latitude, valid_longitude

DECIMAL_PATTERN = r"-?\d+(?:\.\d+)?"
COUNT_PATTERN = r"\d{1,18}"
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def _read(cell: Column, pattern: str, data_type: str) -> Column:
    return F.when(cell.rlike(rf"^ *{pattern} *\z"), F.trim(cell).try_cast(data_type))


def read_latitude(cell: Column) -> Column:
    """Parse a plain decimal in the range [-90, 90]."""
    return valid_latitude(_read(cell, DECIMAL_PATTERN, "double"))


def read_longitude(cell: Column) -> Column:
    """Parse a plain decimal in the range [-180, 180]."""
    return valid_longitude(_read(cell, DECIMAL_PATTERN, "double"))


def read_count(cell: Column) -> Column:
    """Parse an integer with no sign or separators."""
    return _read(cell, COUNT_PATTERN, "long")


def read_date(cell: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _read(cell, DATE_PATTERN, "date")
