"""Time expressions: wall-clock parsing, strict instants and run stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# An alert time as the feed writes it; group 1 is the wall-clock part. A
# trailing offset is tolerated and dropped, never applied: "Z", "+HH:MM" (or
# anything after "+"), or "-HH:MM". "-HHMM", fractions, missing seconds and
# date-only text do not match.
WALL_CLOCK_PATTERN = r"^(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})Z?(?:\+.*|-[^-+]*:[^-+]*)?$"

# An instant written exactly with seconds and a zone designator; the offset
# is applied when reading it.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})\z"


def utc(moment: dt.datetime) -> Column:
    """A moment as a literal; one without a zone is in UTC, whatever zone the
    driver's machine is in."""
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc))


def wall_clock(text: Column) -> Column:
    """Group 1 of the wall-clock pattern as ``timestamp_ntz``; null when the
    text does not match or names a date or time that does not exist."""
    part = F.regexp_extract(text, WALL_CLOCK_PATTERN, 1)
    return F.when(text.rlike(WALL_CLOCK_PATTERN), part.try_cast("timestamp_ntz"))


def strict_instant(text: Column) -> Column:
    """An instant with its offset applied; null unless written exactly as
    ``YYYY-MM-DDTHH:MM:SS`` plus ``Z`` or ``+HH:MM`` / ``-HH:MM``."""
    return F.when(text.rlike(INSTANT_PATTERN), text.try_cast("timestamp"))


def download_stamp(ts: Column) -> Column:
    """ISO text of an instant in UTC with a ``Z``; the microsecond part is
    left out when it is zero (``2025-03-01T15:54:59Z``)."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    return F.when(ts.isNull(), F.lit(None)).otherwise(
        F.concat(base, F.when(micros != "000000", F.concat(F.lit("."), micros)).otherwise(F.lit("")), F.lit("Z"))
    )


def hour_parts(ts: Column) -> list[Column]:
    """Zero-padded year, month, day and hour strings of a timestamp."""
    return [
        F.date_format(ts, "yyyy").alias("alert_year"),
        F.date_format(ts, "MM").alias("alert_month"),
        F.date_format(ts, "dd").alias("alert_day"),
        F.date_format(ts, "HH").alias("alert_hour"),
    ]
