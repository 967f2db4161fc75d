"""Attaching customer features to events: current table lookup and point-in-time join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.features import SERVED_FEATURES
from tillflow.operators.scan import CHUNK, Running, assign_chunks, cluster_keys, no_chunks, running, spread_rows

_ZERO = {"Count": "long", "Sum": "double", "Min": "double", "Max": "double", "Mean": "double",
         "categ_0": "double", "categ_1": "double", "categ_2": "double", "categ_3": "double",
         "categ_4": "double", "QuantityCanceled": "int", "Churn": "int"}


def zero_filled(col_name: str, source: str | None = None):
    """A served feature with 0 for an event that has no feature row."""
    typ = _ZERO[col_name]
    return F.coalesce(F.col(source or col_name).cast(typ), F.lit(0).cast(typ)).alias(col_name)


def online_feature_join(events: DataFrame, table: DataFrame) -> DataFrame:
    """Left-join each event to its customer's row of the current feature table on the
    exact CustomerID; unknown customers get 0 for all 12 features.

    The feature table has one row per customer.  Adaptive execution broadcasts it
    when its measured size allows and otherwise shuffles both sides on CustomerID,
    splitting skewed customer partitions."""
    feats = table.select(F.col("CustomerID").alias("_fk"),
                         *[F.col(c).alias(f"_f_{c}") for c in SERVED_FEATURES])
    joined = events.join(feats, events["CustomerID"] == feats["_fk"], "left")
    return joined.select(*events.columns, *[zero_filled(c, f"_f_{c}") for c in SERVED_FEATURES])


def feature_asof_join(events: DataFrame, event_ms: str, changelog: DataFrame,
                      inclusive: bool = True, rows_per_chunk: int = 500_000,
                      max_hot_keys: int = 10_000, arrivals: DataFrame | None = None,
                      message_key: list[str] | None = None) -> DataFrame:
    """Point-in-time join: each event gets the newest changelog row of its customer
    whose ``available_at`` is at or before (``inclusive``) or strictly before the
    event time ``event_ms`` (epoch ms); among rows available at the same time the
    highest Count wins.  No row gives a null ``available_at`` and zero features.

    Built as one ordered pass over the union of feature rows and events per
    customer: the last feature row seen before an event is the one it gets.  Hot
    customers are cut into time chunks by the running-scan operator, before anything is
    shuffled.  ``arrivals`` (CustomerID, available_at) has a row for each line that may have
    given a feature row; counting these spares a second run of the changelog.
    ``message_key`` names the columns by which copies of an event are known: one of each is
    returned, and found where the join has put them, so the joined rows are not shuffled again.
    """
    feat_kind, event_kind = (0, 1) if inclusive else (1, 0)
    ev = events.select("*", F.lit(event_kind).alias("_kind"),
                       (F.col(event_ms).cast("long") * 1000).alias("_t"),
                       F.lit(None).cast("long").alias("_cnt"))
    row = F.struct(F.col("available_at"), *[F.col(c) for c in SERVED_FEATURES])
    fr = changelog.select(F.col("CustomerID"), F.lit(feat_kind).alias("_kind"),
                          F.unix_micros("available_at").alias("_t"),
                          F.col("Count").alias("_cnt"), row.alias("_row"))
    ev = ev.withColumn("_row", F.lit(None).cast(fr.schema["_row"].dataType))
    for c in ev.columns:
        if c not in fr.columns:
            fr = fr.withColumn(c, F.lit(None).cast(ev.schema[c].dataType))
    fr = fr.select(*ev.columns)
    counted = arrivals if arrivals is not None else changelog
    placed = ev.select("CustomerID", F.col("_t").alias("_pos")).union(
        counted.select("CustomerID", F.unix_micros("available_at")))
    clustered, chunking = assign_chunks(ev.unionByName(fr), ["CustomerID"], F.col("_t"), rows_per_chunk=rows_per_chunk,
                                        max_hot_keys=max_hot_keys, placed=placed)
    lines = 0 if arrivals is None else arrivals.count()
    if chunking.active:
        clustered = spread_rows(clustered, cluster_keys(["CustomerID"], chunking), lines)
    else:
        # Feature changelogs come partitioned by customer; shuffling only the events the
        # same way lets the union keep that partitioning for the window below.
        clustered, chunking = no_chunks(spread_rows(ev, ["CustomerID"], lines).unionByName(fr), ["CustomerID"])
    order = [F.col("_t"), F.col("_kind"), F.col("_cnt")]
    scanned = running(clustered, ["CustomerID"], order,
                      [Running("_match", "last", F.col("_row"))], chunking)
    out = scanned.filter(F.col("_kind") == event_kind)
    joined = out.select(*events.columns, CHUNK, F.col("_match.available_at").alias("available_at"),
                        *[zero_filled(c, f"_match.{c}") for c in SERVED_FEATURES])
    if message_key:
        joined = joined.dropDuplicates([*cluster_keys(["CustomerID"], chunking), *message_key])
    return joined.drop(CHUNK)
