"""Date and timestamp parsing.

Spark's cast is too lenient for register data (it accepts ``2020`` as a date), so a regex validates the format and
the cast only checks that the date exists. Results do not depend on the session time zone or ANSI mode.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, regexp_extract, replace, timestamp_add

_EPOCH = datetime(1970, 1, 1)
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}"
_ISO_TIMESTAMP_PATTERN = _ISO_DATE_PATTERN + r"[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?\z"
_LENIENT_DATE_PATTERN = (
    r"\A\s*((?!0000)\d{4}([-/])\d{1,2}\2\d{1,2})(?:\s*\z|[ T]\d{1,2}:\d{2})"
)


def register_date(text: Column | str) -> Column:
    """Parse a year-first register date with ``-`` or ``/`` and optional zero padding, whitespace and time of day."""
    return replace(
        regexp_extract(text, _LENIENT_DATE_PATTERN, 1), lit("/"), lit("-")
    ).try_cast("date")


def iso_date_or_null(text: Column | str) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date, ignoring any trailing text."""
    return regexp_extract(text, _ISO_DATE_PATTERN, 0).try_cast("date")


def iso_timestamp_or_null(text: Column | str) -> Column:
    """Parse ``text`` as ``timestamp_ntz`` if the entire string is an ISO date and time with seconds."""
    return regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 0).try_cast("timestamp_ntz")


def utc_timestamp_literal(timestamp: datetime | None = None) -> Column:
    """Return ``timestamp`` (default: now) as a UTC ``timestamp_ntz``. As a literal, it is stable on task retries."""
    timestamp = timestamp or datetime.now(timezone.utc)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    elapsed = (
        col(timestamp) if isinstance(timestamp, str) else timestamp
    ) - utc_timestamp_literal(_EPOCH)
    return (elapsed.cast("decimal(18,6)") * 1_000_000).cast("long")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz``."""
    return timestamp_add("MICROSECOND", micros, utc_timestamp_literal(_EPOCH))
