"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Java's String.trim removes: every code point up to U+0020
# (space and the C0 control characters).
_JAVA_TRIM = r"^[\x{0000}-\x{0020}]+|[\x{0000}-\x{0020}]+$"

# Unicode white space as Python's str.strip() sees it: tab, line feed, vertical
# tab, form feed, carriage return, the four information separators, space,
# next line, no-break space, ogham space, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
_WS_CLASS = (r"[\t\n\x{000B}\x{000C}\r\x{001C}-\x{001F} \x{0085}\x{00A0}\x{1680}"
             r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
_UNICODE_STRIP = f"^{_WS_CLASS}+|{_WS_CLASS}+$"


def java_trim(col: Column) -> Column:
    """Remove leading and trailing spaces and control characters (code points <= 32)."""
    return F.regexp_replace(col, _JAVA_TRIM, "")


def unicode_strip(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, _UNICODE_STRIP, "")


def is_present(col: Column) -> Column:
    """True when a key cell is usable: not null, not '' and not the text 'null'.

    The test is exact: no trimming and no case folding.
    """
    return col.isNotNull() & (col != F.lit("")) & (col != F.lit("null"))


def strip_cancel_prefix(col: Column) -> Column:
    """Drop one leading capital 'C' from an invoice number."""
    return F.regexp_replace(col, r"^C", "")
