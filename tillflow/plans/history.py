"""Customers at many dates: snapshots of their features, churn labels and segment changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.operators import clean, scoring
from tillflow.operators.features import FEATURE_COLUMNS
from tillflow.plans.training import FlowOptions, TrainingFlow
from tillflow.tables import read_table


def month_starts(first: tuple[int, int], last: tuple[int, int]) -> list[dt.datetime]:
    """Midnights (UTC) at the start of each month from ``first`` to ``last``, (year, month) each."""
    months = range(first[0] * 12 + first[1] - 1, last[0] * 12 + last[1])
    return [dt.datetime(m // 12, m % 12 + 1, 1, tzinfo=dt.timezone.utc) for m in months]


def _dates(cutoffs: list[dt.datetime]) -> Column:
    return F.array(*[F.lit(c) for c in cutoffs])


def feature_snapshots(changelog: DataFrame, cutoffs: list[dt.datetime]) -> DataFrame:
    """The features of every customer as they stood at each cutoff, all in one pass.

    ``changelog`` has feature rows with ``available_at``.  A row is first seen at the earliest
    cutoff after it became available and lasts until a later row of the customer is seen.  So
    only one row for each customer and cutoff goes into the window that finds its end, and a
    customer with many rows is reduced before the shuffle.
    """
    number = F.size(F.filter(_dates(cutoffs), lambda c: c < F.col("available_at")))
    seen = changelog.select(*FEATURE_COLUMNS, number.alias("_from")).filter(F.col("_from") < len(cutoffs))
    others = [c for c in FEATURE_COLUMNS if c != "CustomerID"]
    latest = seen.groupBy("CustomerID", "_from").agg(F.max_by(F.struct(*others), "Count").alias("_row")) \
        .select("CustomerID", "_from", *[F.col(f"_row.{c}").alias(c) for c in others])
    until = F.lead("_from", 1, len(cutoffs)).over(Window.partitionBy("CustomerID").orderBy("_from"))
    each = latest.withColumn("_until", until).withColumn("_at", F.explode(F.sequence(F.col("_from"), F.col("_until") - 1)))
    return each.select(F.get(_dates(cutoffs), F.col("_at")).alias("cutoff"), *FEATURE_COLUMNS)


def purchases_within(lines: DataFrame, cutoffs: list[dt.datetime], days: int) -> DataFrame:
    """``(cutoff, CustomerID)`` of the customers who bought within ``days`` from each cutoff on.

    A purchase is an accepted raw line with a positive quantity, by its own date, whenever it
    arrived.  Repeated lines make no difference."""
    bought = clean.typed_raw_fields(clean.drop_missing_keys(lines)).filter("_valid AND _qty > 0")
    date = F.col("_date_ts")
    horizon = F.make_dt_interval(F.lit(days))
    open_at = F.filter(_dates(cutoffs), lambda c: (c <= date) & (date < c + horizon))
    return bought.select(F.explode(open_at).alias("cutoff"), "CustomerID").distinct()


def churn_training_set(lines: DataFrame, categories: DataFrame, cutoffs: list[dt.datetime], days: int = 90,
                       options: FlowOptions = FlowOptions()) -> DataFrame:
    """Each customer's features at each cutoff, with ``Churn`` = 1 if no purchase follows within
    ``days``.  Features use only lines that had arrived by the cutoff; later lines can change
    labels alone."""
    snapshots = feature_snapshots(TrainingFlow(lines, categories, options).changelog_with_source, cutoffs)
    stayed = purchases_within(lines, cutoffs, days).withColumn("_stayed", F.lit(True))
    labelled = snapshots.drop("Churn").join(stayed, ["cutoff", "CustomerID"], "left")
    return labelled.withColumn("Churn", F.when(F.col("_stayed"), 0).otherwise(1)) \
        .select("cutoff", *FEATURE_COLUMNS)


def segment_transitions(snapshots: DataFrame, model: scoring.SegmentModel) -> DataFrame:
    """How many customers moved from one segment to another between consecutive snapshots;
    ``from_segment`` is -1 for those who had no features before."""
    before = F.lag("segment", 1, -1).over(Window.partitionBy("CustomerID").orderBy("cutoff"))
    moves = scoring.score(snapshots, model).select(
        F.date_from_unix_date(F.floor(F.unix_seconds("cutoff") / 86_400).cast("int")).alias("month"),
        before.alias("from_segment"), F.col("segment").alias("to_segment"))
    return moves.groupBy("month", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))


def churn_training_set_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The churn training set at the month starts from February 2023 to September 2024."""
    return churn_training_set(read_table(spark, tables_dir, "invoice_lines"), read_table(spark, tables_dir, "desc_categories"),
                              month_starts((2023, 2), (2024, 9)))


def segment_transitions_monthly_from_tables(spark: SparkSession, tables_dir: str, model_name: str = "segments_a") -> DataFrame:
    """Moves between segments from month to month, February 2023 to January 2025."""
    flow = TrainingFlow(read_table(spark, tables_dir, "invoice_lines"), read_table(spark, tables_dir, "desc_categories"))
    snapshots = feature_snapshots(flow.changelog_with_source, month_starts((2023, 2), (2025, 1)))
    return segment_transitions(snapshots, scoring.load_model(read_table(spark, tables_dir, "segment_model"), model_name))
