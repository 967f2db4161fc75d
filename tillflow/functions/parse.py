"""Parsing the untyped text cells of raw invoice lines.

Each parser returns null for text it does not accept, so callers can route the
line to quarantine instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^[+-]?[0-9]+\z"
_PRICE_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
_ISO_LAYOUT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
_US_LAYOUT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}\z"


def int_text(col: Column, to: str = "int") -> Column:
    """Optional sign and ASCII digits only, in range for ``to``; else null."""
    return F.when(col.rlike(_INT_TEXT), col.try_cast(to))


def long_text_unsigned_plus(col: Column) -> Column:
    """Optional '-' and ASCII digits only, within long range; else null."""
    return F.when(col.rlike(r"^-?[0-9]+\z"), col.try_cast("long"))


def price_text(col: Column) -> Column:
    """Optional '-', digits, optional fraction; no spaces, '+', exponent or comma."""
    return F.when(col.rlike(_PRICE_TEXT), col.try_cast("double"))


def category_value(col: Column) -> Column:
    """A category cell as int when it is an optional sign and digits fitting int."""
    return int_text(col, "int")


def invoice_date_ts(col: Column) -> Column:
    """Parse ``yyyy-M-d H:m:s`` or ``M/d/yyyy H:m`` (whole text) as a UTC timestamp.

    The regular expressions pin the shape (a 4-digit year, 1 or 2 digits
    elsewhere); the strict datetime parser then rejects impossible dates and
    times.  Any other text gives null.
    """
    in_utc = F.concat(col, F.lit(" +0000"))  # else the session's time zone would count
    return (F.when(col.rlike(_ISO_LAYOUT), F.try_to_timestamp(in_utc, F.lit("yyyy-M-d H:m:s xx")))
            .when(col.rlike(_US_LAYOUT), F.try_to_timestamp(in_utc, F.lit("M/d/yyyy H:m xx"))))


def invoice_date_epoch(col: Column) -> Column:
    """Epoch seconds of :func:`invoice_date_ts`."""
    return F.unix_seconds(invoice_date_ts(col))
