"""Date and timestamp helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_sub,
    floor,
    least,
    lit,
    octet_length,
    struct,
    substring,
    to_csv,
    to_timestamp,
    weekday,
    when,
)

MINUTES_PER_DAY = 24 * 60
STAMP_FORMAT = "yyyyMMdd'T'HHmmss.SSSSSSX"

# yyyy-MM-dd, optionally followed by " HH:mm:ss", optionally followed by an offset such as "-05:00".
_HOURS_MINUTES = r"(?:[01]\d|2[0-3]):[0-5]\d"
VENDOR_DATE_PATTERN = rf"^(?!0000)\d{{4}}-\d\d-\d\d(?: {_HOURS_MINUTES}:[0-5]\d(?:[+-]{_HOURS_MINUTES})?)?\z"


def utc_day(text: Column) -> Column:
    """Parse a vendor date string into a UTC date, or null if invalid. Values without an offset are treated as UTC."""

    def parse_minutes_at(position: int) -> Column:
        hours, minutes = (
            substring(text, start, 2).cast("int") for start in (position, position + 3)
        )
        return when(octet_length(text) > position, hours * 60 + minutes).otherwise(0)

    offset_minutes = when(text.contains("+"), 1).otherwise(-1) * parse_minutes_at(21)
    day_shift = floor((parse_minutes_at(12) - offset_minutes) / MINUTES_PER_DAY).cast(
        "int"
    )
    return when(
        text.rlike(VENDOR_DATE_PATTERN),
        date_add(substring(text, 1, 10).try_cast("date"), day_shift),
    )


def add_weekdays(day: Column, count: Column) -> Column:
    """Add ``count`` weekdays (at least 1) to ``day``. Holidays count as weekdays."""
    monday = date_sub(day, weekday(day))
    weekday_offset = least(weekday(day), lit(4)) + count
    return date_add(
        monday, (floor(weekday_offset / 5) * 7 + weekday_offset % 5).cast("int")
    )


def utc_stamp(moment: Column) -> Column:
    """Format a timestamp as a path-safe UTC string, such as ``20260223T220000.000000Z``."""
    # Unlike date_format, to_csv accepts an explicit time zone.
    return to_csv(struct(moment), {"timeZone": "UTC", "timestampFormat": STAMP_FORMAT})


def from_utc_stamp(timestamp_str: Column) -> Column:
    """Parse a string produced by ``utc_stamp`` into a timestamp."""
    return to_timestamp(timestamp_str, STAMP_FORMAT)
