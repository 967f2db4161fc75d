"""Joins in which one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_spread(rows: DataFrame, answers: DataFrame, key: str, block: str = "block") -> DataFrame:
    """Left join of ``rows`` with ``answers``, which has one row for each ``key``.

    The answer to a key is first sent to each block that has the key, then joined on
    (block, key).  So the rows of a frequent key stay spread over all blocks.
    """
    asked = rows.select(block, key).distinct()
    return rows.join(asked.join(answers, key), [block, key], "left")
