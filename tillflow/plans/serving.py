"""Scoring live events: feature lookup, segment prediction and the prediction record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.times import floor_millis
from tillflow.operators import asof, clean, scoring
from tillflow.operators.features import SERVED_FEATURES

EVENT_FIELDS = ["topic_partition", "topic_offset", "InvoiceNo", "InvoiceDate", "Quantity",
                "UnitPrice", "Description", "CustomerID", "Country", "currentTs"]


def prediction_record(scored: DataFrame, clock: Column | None) -> DataFrame:
    """The prediction record: event fields (InvoiceDate as a timestamp), the 12
    served features, the prediction and, when a clock is given, predictionTs."""
    cols = [F.col(c) for c in EVENT_FIELDS]
    cols[3] = F.timestamp_seconds("InvoiceDate").alias("InvoiceDate")
    out = [*cols, *[F.col(c) for c in SERVED_FEATURES],
           F.col("segment").cast("double").alias("prediction")]
    if clock is not None:
        out.append(clock.cast("long").alias("predictionTs"))
    return scored.select(*out)


def score_events(events: DataFrame, feature_table: DataFrame, model: scoring.SegmentModel,
                 clock: Column | None) -> DataFrame:
    """Score every distinct live message (not cleaned) against the current features.

    Copies of a message share its customer, so they are dropped after the join,
    within the join's partitioning by customer, instead of in a shuffle of their own."""
    joined = asof.online_feature_join(events.select(*EVENT_FIELDS), feature_table)
    msgs = clean.distinct_messages(joined, ["CustomerID"])
    return prediction_record(scoring.score(msgs, model), clock)


def score_events_replay(events: DataFrame, changelog_with_source: DataFrame,
                        model: scoring.SegmentModel, inclusive: bool = True,
                        arrivals: DataFrame | None = None) -> DataFrame:
    """Point-in-time scoring: each message gets the newest feature row available at
    its production time (currentTs), then a prediction."""
    msgs = asof.feature_asof_join(events.select(*EVENT_FIELDS), "currentTs", changelog_with_source,
                                  inclusive, arrivals=arrivals, message_key=clean.MESSAGE_KEY)
    return prediction_record(scoring.score(msgs, model), None)


def model_disagreements(events: DataFrame, changelog_with_source: DataFrame, models: list[scoring.SegmentModel],
                        arrivals: DataFrame | None = None) -> DataFrame:
    """Per minute of production time, how many messages the models put in different segments,
    each scored with the features available at its time."""
    joined = asof.feature_asof_join(events.select(*clean.MESSAGE_KEY, "CustomerID", "currentTs"), "currentTs",
                                    changelog_with_source, arrivals=arrivals, message_key=clean.MESSAGE_KEY)
    segments = F.array_distinct(F.array(*[scoring.nearest_center(m, scoring.vector())["segment"] for m in models]))
    scored = joined.select(
        F.timestamp_millis(floor_millis(F.col("currentTs"), 60_000)).alias("window_start"), (F.size(segments) > 1).alias("differ"))
    return scored.groupBy("window_start").agg(F.count(F.lit(1)).alias("events"), F.count_if("differ").alias("disagreements")) \
        .withColumn("disagreement_share", F.col("disagreements") / F.col("events"))
