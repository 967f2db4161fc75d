"""Exact quantiles and gaps between distributions, from counts of distinct values.

Rows are first reduced to one per distinct value; running sums over these are cut into chunks
where a group has very many, so no task sorts or holds all values of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.scan import Running, assign_chunks, cluster_keys, running


def _cumulated(counts: DataFrame, keys: list[str], position: Column, sums: list[str], rows_per_chunk: int) -> DataFrame:
    """Replace the columns ``sums`` by their running sums in order of ``value``."""
    cut, chunking = assign_chunks(counts, keys, position, rows_per_chunk=rows_per_chunk)
    dealt = cut.repartition(*cluster_keys(keys, chunking))
    return running(dealt, keys, [F.col("value")], [Running(s, "sum", F.col(s)) for s in sums], chunking)


def smallest_covering(rows: DataFrame, keys: list[str], value: str, percent: int,
                      rows_per_chunk: int = 2_000_000) -> DataFrame:
    """``(*keys, value)``: per group the smallest long that at least ``percent`` of the group's
    values do not exceed.  Null values and groups without values have no part.  Keys are not null."""
    counts = rows.filter(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("value")) \
        .agg(F.count(F.lit(1)).alias("n"))
    whole = counts.groupBy(*keys).agg(F.sum("n").alias("whole"))
    covered = _cumulated(counts, keys, F.col("value"), ["n"], rows_per_chunk).join(whole, keys)
    return covered.filter(F.col("n") * 100 >= F.col("whole") * percent).groupBy(*keys).agg(F.min("value").alias(value))


def largest_gap(rows: DataFrame, rows_per_chunk: int = 2_000_000) -> DataFrame:
    """``(feature, distance)``: the largest difference, over all v, between the shares of values up
    to v on two sides.

    ``rows`` has ``feature``, ``value`` (double) and ``side``, 1 or -1, with equally many rows on
    both sides of a feature."""
    counts = rows.groupBy("feature", "value").agg(F.sum("side").alias("gap"), F.count(F.lit(1)).alias("n"))
    size = counts.groupBy("feature").agg((F.sum("n") / 2).alias("size"))
    position = F.floor(F.greatest(F.least(F.col("value"), F.lit(1e12)), F.lit(-1e12)) * 1000)
    gaps = _cumulated(counts, ["feature"], position, ["gap"], rows_per_chunk)
    return gaps.groupBy("feature").agg(F.max(F.abs("gap")).alias("gap")).join(size, "feature") \
        .select("feature", (F.col("gap") / F.col("size")).alias("distance"))
