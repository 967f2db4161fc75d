"""Times as epoch numbers and UTC text, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_millis(ms: Column, step_ms: int) -> Column:
    """Floor epoch milliseconds to a multiple of ``step_ms`` (also for negatives)."""
    return F.floor(ms / F.lit(step_ms)).cast("long") * F.lit(step_ms)


def utc_day(ms: Column) -> Column:
    """The UTC date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))


def iso_instant(ts: Column) -> Column:
    """ISO-8601 UTC instant text such as ``2024-06-01T09:00:00Z``."""
    seconds = F.unix_seconds(ts)
    day = F.date_from_unix_date(F.floor(seconds / 86_400).cast("int"))
    rest = F.pmod(seconds, F.lit(86_400))
    clock = F.format_string("T%02d:%02d:%02dZ", F.floor(rest / 3600), F.floor(rest / 60) % 60, rest % 60)
    return F.concat(day.cast("string"), clock)
