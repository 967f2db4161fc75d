"""Data quality across flows: category suggestions, training against serving, topic health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import utc_day
from tillflow.operators import latency
from tillflow.operators.category import category_dimension, usable_categories
from tillflow.operators.clean import MESSAGE_KEY
from tillflow.operators.distribution import largest_gap, smallest_covering
from tillflow.operators.features import SERVED_FEATURES, latest_per_customer
from tillflow.operators.nearest import nearest_texts
from tillflow.operators.scoring import SegmentModel, load_model, score
from tillflow.operators.search import normalise
from tillflow.plans.live import LiveFlow, LiveRepairs
from tillflow.plans.retail_queries import training_flow, unknown_descriptions_from_tables
from tillflow.tables import read_table

COMPARED_FEATURES = [c for c in SERVED_FEATURES if c != "Churn"]


def category_suggestions(unknown: DataFrame, dimension: DataFrame) -> DataFrame:
    """For each unknown description the most similar known key and its category.

    Case, punctuation and repeated spaces make no difference.  There is no cut-off; without
    known keys the suggestion is null."""
    known = usable_categories(dimension)
    rows = unknown.withColumn("text", normalise(F.col("description")))
    found = nearest_texts(rows, known.select("key", normalise(F.col("key")).alias("norm")))
    return rows.join(found, "text", "left").join(known, "key", "left") \
        .select("description", "lines", F.col("key").alias("match_key"), "similarity", "category")


def train_serve_skew(training: DataFrame, live: DataFrame) -> DataFrame:
    """How far the features of the same customers differ between two feature tables.

    One row per feature: customers in both tables, the mean on each side, and the largest
    difference between the shares of customers up to any value (0: same distribution)."""
    both = training.select("CustomerID", F.struct(*COMPARED_FEATURES).alias("t")) \
        .join(live.select("CustomerID", F.struct(*COMPARED_FEATURES).alias("l")), "CustomerID")
    value = lambda side, name: F.col(f"{side}.{name}").cast("double")
    pairs = both.select(F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), value("t", c).alias("t"), value("l", c).alias("l"))
                                           for c in COMPARED_FEATURES])))
    means = pairs.groupBy("feature").agg(F.count(F.lit(1)).alias("customers"), F.avg("t").alias("training_mean"),
                                         F.avg("l").alias("live_mean"))
    sides = pairs.select("feature", F.inline(F.array(F.struct(F.round("t", 6).alias("value"), F.lit(1).alias("side")),
                                                     F.struct(F.round("l", 6).alias("value"), F.lit(-1).alias("side")))))
    names = training.sparkSession.createDataFrame([(c,) for c in COMPARED_FEATURES], "feature string")
    return names.join(means, "feature", "left").join(largest_gap(sides), "feature", "left") \
        .select("feature", F.coalesce("customers", F.lit(0)).alias("customers"), "training_mean", "live_mean", "distance")


def prediction_topic_health(scored: DataFrame) -> DataFrame:
    """Per UTC day and model: messages, redelivered copies, damaged clocks, late messages, and mean
    and 95th percentile of latency over messages whose clock can be read."""
    copies = scored.groupBy(*MESSAGE_KEY).agg((F.count(F.lit(1)) - 1).alias("copies"))
    graced = latency.grace_filter(latency.event_time(scored), messages=scored)
    readable = F.col("currentTs") >= 0
    took = F.when(readable, F.col("predictionTs") - F.col("currentTs"))
    messages = graced.join(copies, MESSAGE_KEY).select(
        utc_day(F.unix_millis("msg_ts")).alias("day"), "model_name", "copies", "dropped", took.alias("p95_latency"))
    number = lambda condition: F.count(F.when(condition, 1))
    keys, late = ["day", "model_name"], F.col("p95_latency")
    counted = messages.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("copies").alias("redelivered"), number(late.isNull()).alias("bad_clock"),
        number(late < 0).alias("skewed"), number(F.col("dropped")).alias("late"), F.avg(late).alias("avg_latency"))
    return counted.join(smallest_covering(messages, keys, "p95_latency", 95), keys, "left")


def live_repair_impact(events: DataFrame, categories: DataFrame, model: SegmentModel) -> DataFrame:
    """What each customer's live features and segment become once the live ledger accumulates and
    the category lookup trims.  Repaired columns are null for customers without a repaired row."""
    def side(repairs: LiveRepairs, mark: str) -> DataFrame:
        rows = score(latest_per_customer(LiveFlow(events, categories, repairs=repairs).changelog), model)
        return rows.select("CustomerID", *[F.col(c).alias(c + mark) for c in ("Count", "Sum", "Mean", "segment")])
    both = side(LiveRepairs(), "").join(side(LiveRepairs(accumulate=True, trim=True), "_repaired"), "CustomerID", "left")
    return both.select("CustomerID", *[c + mark for c in ("Count", "Sum", "Mean", "segment") for mark in ("", "_repaired")])


def live_flow_repair_impact_from_tables(spark: SparkSession, tables_dir: str, model_name: str = "segments_a") -> DataFrame:
    """The effect of the live flow's repairs on all its customers."""
    return live_repair_impact(read_table(spark, tables_dir, "live_events"), read_table(spark, tables_dir, "desc_categories"),
                              load_model(read_table(spark, tables_dir, "segment_model"), model_name))


def category_suggestions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A category for every description that the dimension cannot resolve."""
    return category_suggestions(unknown_descriptions_from_tables(spark, tables_dir).select("description", "lines"),
                                category_dimension(read_table(spark, tables_dir, "desc_categories")))


def train_serve_skew_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of the training flow against those of the live flow."""
    live = LiveFlow(read_table(spark, tables_dir, "live_events"), read_table(spark, tables_dir, "desc_categories"))
    return train_serve_skew(training_flow(spark, tables_dir).latest, latest_per_customer(live.changelog))


def prediction_topic_health_daily_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily health of the prediction topic."""
    return prediction_topic_health(read_table(spark, tables_dir, "scored_events"))
