"""Helpers for timestamps without a time zone, which are UTC by convention.

These functions do not depend on the session time zone, so results do not shift on a cluster that
observes daylight saving time.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP = "timestamp_ntz"

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_OFFSET_PATTERN = r"[+-]\d\d:\d\d"
_EVENT_TIME_PATTERN = rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}(\.\d+)?Z?\z"
_LOGGED_TIME_PATTERN = rf"\A{_DATE_PATTERN} {_TIME_PATTERN}(\.\d{{1,6}})?\z"
_ISO_UTC_PATTERN = rf"\A{_DATE_PATTERN}([T ]\d\d:\d\d(:\d\d(\.\d+)?Z?)?)?\z"
_ISO_OFFSET_PATTERN = (
    rf"\A{_DATE_PATTERN}[T ]{_TIME_PATTERN}(\.\d+)?{_OFFSET_PATTERN}\z"
)
_DAY_MONTH_NAME_YEAR_PATTERN = r"\A\d\d-[A-Za-z]{3}-\d{4}\z"
_MONTH_DAY_YEAR_PATTERN = r"\A\d\d?/\d\d?/\d{4}\z"


def time_literal(timestamp: datetime | None) -> Column:
    """Return a timestamp literal, or a typed null for ``None``."""
    return F.lit(timestamp and timestamp.isoformat()).cast(TIMESTAMP)


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    text = timestamp.cast(TIMESTAMP).cast("string")
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(
        F.concat(text, F.lit(".000000"))
    )


def parse_logged_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with up to six fractional digits; other input becomes null."""
    return F.when(text.rlike(_LOGGED_TIME_PATTERN), text.try_cast(TIMESTAMP))


def parse_event_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with optional fraction and ``Z``; other input becomes null."""
    return F.when(text.rlike(_EVENT_TIME_PATTERN), text.try_cast(TIMESTAMP))


def parse_any_time(text: Column) -> Column:
    """Parse a manually entered timestamp in ISO, ``dd-MMM-yyyy`` or ``M/d/yyyy`` format.

    Other formats and invalid dates become null. A regex match selects the parser, so each value
    is parsed once instead of being tried against every format in turn.
    """
    offset = F.substring(text, -6, 6).try_cast("interval hour to minute")
    return (
        F.when(text.rlike(_ISO_UTC_PATTERN), text.try_cast(TIMESTAMP))
        .when(
            text.rlike(_DAY_MONTH_NAME_YEAR_PATTERN),
            F.try_to_date(text, "dd-MMM-yyyy").cast(TIMESTAMP),
        )
        .when(
            text.rlike(_MONTH_DAY_YEAR_PATTERN),
            F.try_to_date(text, "M/d/yyyy").cast(TIMESTAMP),
        )
        .when(text.rlike(_ISO_OFFSET_PATTERN), text.try_cast(TIMESTAMP) - offset)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, after flooring each to a whole second."""
    epoch = time_literal(datetime(1970, 1, 1))

    def to_epoch_seconds(timestamp: Column) -> Column:
        return F.floor((timestamp.cast(TIMESTAMP) - epoch).cast("decimal(18,6)")).cast(
            "long"
        )

    return to_epoch_seconds(end) - to_epoch_seconds(start)
