"""UTC date and timestamp functions, independent of the session and system time zones."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# A date with dashes or slashes, optionally followed by a time with an optional UTC offset.
TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}(?:-\d\d-|/\d\d/)\d\d"
    r"(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    r"(?:Z|[+-](?:[01]\d|2[0-3])(?::[0-5]\d)?)?)?\z"
)


def parse_timestamp(text: Column) -> Column:
    """Parse text matching `TIMESTAMP_PATTERN` as a timestamp; return null if it is invalid.

    The time defaults to midnight and the time zone to UTC.
    """

    def parse_two_digits(position: int) -> Column:
        return F.when(
            F.length(text) > position, text.substr(position, 2).cast("int")
        ).otherwise(0)

    day = F.replace(text.substr(1, 10), F.lit("/"), F.lit("-")).try_cast("date")
    time_of_day = (
        parse_two_digits(12) * 3600 + parse_two_digits(15) * 60 + parse_two_digits(18)
    )
    zone_sign = F.when(text.substr(20, 1) == "-", -1).otherwise(1)
    zone_offset = zone_sign * (parse_two_digits(21) * 3600 + parse_two_digits(24) * 60)
    epoch_seconds = (
        F.unix_date(day).cast("long") * SECONDS_PER_DAY + time_of_day - zone_offset
    )
    return F.when(text.rlike(TIMESTAMP_PATTERN), F.timestamp_seconds(epoch_seconds))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds.

    Uses epoch time because subtracting timestamps directly depends on the session time zone.
    """
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_midnight(day: date) -> Column:
    """Return the timestamp of the start of `day` in UTC."""
    return F.lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """An instant printed like `2019-03-08 05:00:00+00:00`."""
    seconds = F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY))
    time_part = F.format_string(
        " %02d:%02d:%02d+00:00",
        F.floor(seconds / 3600),
        F.floor(seconds / 60) % 60,
        seconds % 60,
    )
    return F.concat(utc_date(timestamp).cast("string"), time_part)
