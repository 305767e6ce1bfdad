"""Date formatting, timestamp parsing and duration expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shop's customers are in the UTC+7 time zone.
LOCAL_UTC_OFFSET_HOURS = 7

# Creation times use the format yyyy-M-d H:m:s, with optional leading zeros.
_CREATION_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\z"


def format_date(timestamp_col: str, utc_offset_hours: int = 0) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``, in UTC unless an offset is given."""
    seconds = f"unix_seconds(`{timestamp_col}`) + {utc_offset_hours * 3600}"
    return F.expr(f"CAST(date_from_unix_date(floor(({seconds}) / 86400)) AS STRING)")


def format_local_time(
    timestamp_col: str, utc_offset_hours: int = LOCAL_UTC_OFFSET_HOURS
) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in local time."""
    seconds = f"unix_seconds(`{timestamp_col}`) + {utc_offset_hours * 3600}"
    return F.expr(
        f"CAST(timestampadd(SECOND, {seconds}, TIMESTAMP_NTZ '1970-01-01') AS STRING)"
    )


def parse_creation_time(text: Column | str) -> Column:
    """Parse a review's creation time as UTC, returning null for other formats or invalid dates."""
    matched = F.regexp_extract(text, _CREATION_TIME_PATTERN, 0)
    return F.concat(matched, F.lit("Z")).try_cast("timestamp_ltz")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return ``end_col`` minus ``start_col`` in seconds, rounded towards negative infinity."""
    micros = f"(unix_micros(`{end_col}`) - unix_micros(`{start_col}`))"
    return F.expr(f"({micros} - pmod({micros}, 1000000)) DIV 1000000")
