"""The description-to-category dimension and its lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import parse, text

# Dimensions up to this many rows are broadcast to every task; larger ones join by shuffle.
DIMENSION_BROADCAST_ROWS = 5_000_000


def category_dimension(source: DataFrame) -> DataFrame:
    """Build (key, value, category) from the category CSV rows (row_no, key, value).

    Keys are stripped of Unicode white space; empty keys are dropped; for each
    stripped key the row with the highest row_no wins, its value kept as text and
    read as an int category when it is a plain signed integer.
    """
    stripped = (source.select(text.unicode_strip(F.col("key")).alias("key"), "value", "row_no")
                .filter(F.col("key").isNotNull() & (F.col("key") != "")))
    return (stripped.groupBy("key")
            .agg(F.max_by("value", "row_no").alias("value"))
            .withColumn("category", parse.category_value(F.col("value"))))


def category_key_conflicts(source: DataFrame) -> DataFrame:
    """Stripped keys that occur on more than one row, with their values in file
    order, the winning (last) value and whether the values disagree."""
    stripped = (source.select(text.unicode_strip(F.col("key")).alias("key"), "value", "row_no")
                .filter(F.col("key").isNotNull() & (F.col("key") != "")))
    grouped = (stripped.groupBy("key")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.array_sort(F.collect_list(F.struct("row_no", "value"))).alias("_vals"),
                    F.max_by("value", "row_no").alias("winner"),
                    F.countDistinct(F.coalesce(F.col("value"), F.lit("\u0000null"))).alias("_nd"))
               .filter(F.col("rows") > 1))
    return grouped.select(
        "key", "rows",
        F.transform("_vals", lambda s: s["value"]).alias("values"),
        "winner",
        (F.col("_nd") > 1).alias("conflicting"))


def usable_categories(dim: DataFrame) -> DataFrame:
    """Dimension rows whose category is an integer."""
    return dim.filter(F.col("category").isNotNull()).select("key", "category")


def fits_broadcast(dim: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> bool:
    """Count (at most ``max_rows + 1``) rows of a dimension to decide on a broadcast."""
    return dim.limit(max_rows + 1).count() <= max_rows


def _maybe_broadcast(dim: DataFrame, max_rows: int) -> DataFrame:
    return F.broadcast(dim) if fits_broadcast(dim, max_rows) else dim


def join_category_trimmed(rows: DataFrame, dim: DataFrame, desc_col: str = "Description",
                          max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Left-join the integer category whose key equals the description trimmed of
    leading and trailing spaces and control characters; ``Category`` is null when
    there is none."""
    cats = _maybe_broadcast(usable_categories(dim).withColumnRenamed("category", "Category"),
                            max_rows)
    keyed = rows.withColumn("_cat_key", text.java_trim(F.col(desc_col)))
    return (keyed.join(cats, keyed["_cat_key"] == cats["key"], "left")
            .drop("key", "_cat_key"))


def join_category_exact(rows: DataFrame, dim: DataFrame, desc_col: str = "Description",
                        max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Category by the untrimmed description; a missing or non-integer value gives 0."""
    cats = _maybe_broadcast(usable_categories(dim).withColumnRenamed("category", "_cat"), max_rows)
    return (rows.join(cats, rows[desc_col] == cats["key"], "left")
            .withColumn("Category", F.coalesce(F.col("_cat"), F.lit(0)))
            .drop("key", "_cat"))
