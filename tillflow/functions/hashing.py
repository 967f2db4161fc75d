"""Seeded pseudo-random values that depend only on their inputs.

The hash is the first 15 hex digits of an MD5 digest read as a long, which any
SQL engine with ``md5`` can reproduce, so results do not depend on
partitioning, row order or engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def portable_hash(*parts: Column) -> Column:
    """Non-negative 60-bit hash of the '|'-joined text of ``parts``."""
    text = F.concat_ws("|", *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def seeded_bit(seed: int, *parts: Column) -> Column:
    """0 or 1 with equal odds, a function of (seed, parts) only."""
    return (portable_hash(F.lit(seed), *parts) % 2).cast("int")
