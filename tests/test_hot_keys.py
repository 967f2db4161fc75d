"""With hot keys forced (a tiny chunk size), every flow equals its unchunked result."""

from __future__ import annotations

import re
from decimal import Decimal

from pyspark.sql import functions as F

from sql_check import assert_same
from tillflow.operators import latency
from tillflow.operators.asof import feature_asof_join
from tillflow.operators.clean import MESSAGE_KEY
from tillflow.operators.scan import Running, assign_chunks, running
from tillflow.plans.training import FlowOptions, TrainingFlow
from tillflow.tables import read_table


def test_training_flow(spark, odd_tables):
    lines = read_table(spark, odd_tables, "invoice_lines")
    cats = read_table(spark, odd_tables, "desc_categories")
    plain = TrainingFlow(lines, cats).changelog_with_source.toPandas()
    hot = TrainingFlow(lines, cats, FlowOptions(rows_per_chunk=500))
    assert_same(hot.changelog_with_source.toPandas(), plain)
    assert_same(hot.quarantine.toPandas(), TrainingFlow(lines, cats).quarantine.toPandas())
    assert_same(hot.latest.toPandas(), TrainingFlow(lines, cats).latest.toPandas())


def test_point_in_time_join(spark, sf_small):
    lines = read_table(spark, sf_small, "invoice_lines")
    cats = read_table(spark, sf_small, "desc_categories")
    changelog = TrainingFlow(lines, cats).changelog_with_source
    events = (read_table(spark, sf_small, "live_events")
              .select("topic_partition", "topic_offset", "CustomerID", "currentTs")
              .dropDuplicates(["topic_partition", "topic_offset"]))
    plain = feature_asof_join(events, "currentTs", changelog).toPandas()
    hot = feature_asof_join(events, "currentTs", changelog, rows_per_chunk=40).toPandas()
    assert_same(hot, plain)
    once = feature_asof_join(events.union(events), "currentTs", changelog, rows_per_chunk=40, message_key=MESSAGE_KEY)
    assert_same(once.toPandas(), plain)


def test_messages_of_one_topic_partition_are_sorted_by_several_tasks(spark):
    messages = spark.range(600_000).select(
        F.lit(0).alias("topic_partition"), F.col("id").alias("topic_offset"),
        F.timestamp_millis("id").alias("msg_ts"), F.col("id").alias("currentTs"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = latency.event_time(messages).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(t["count"] for t in tasks) == 600_000
    assert len(tasks) > 1


def test_event_time_and_grace_rule(spark, odd_tables):
    scored = read_table(spark, odd_tables, "scored_events")
    plain = latency.grace_filter(latency.event_time(scored)).toPandas()
    hot = latency.grace_filter(latency.event_time(scored, rows_per_chunk=200),
                               rows_per_chunk=300).toPandas()
    assert_same(hot, plain)


def test_a_cut_stream_is_shuffled_once_by_chunk(spark, sf_small):
    scored = read_table(spark, sf_small, "scored_events")
    timed = latency.event_time(scored)
    hot = latency.grace_filter(timed, rows_per_chunk=300, messages=scored)
    plan = hot._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
    assert not re.search(r"Exchange hashpartitioning[^\n]*\n[ :+-]*Exchange hashpartitioning", plan)
    assert_same(hot.toPandas(), latency.grace_filter(timed).toPandas())


def test_sums_over_chunks_keep_all_decimal_places(spark):
    rows = spark.range(9).select(F.lit("a").alias("k"), "id", F.lit("0.0000000001").cast("decimal(38,10)").alias("money"))
    cut, chunking = assign_chunks(rows, ["k"], F.col("id"), rows_per_chunk=3)
    assert chunking.active
    sums = running(cut, ["k"], [F.col("id")], [Running("total", "sum", F.col("money"))], chunking)
    assert [r["total"] for r in sums.orderBy("id").collect()] == [Decimal(n).scaleb(-10) for n in range(1, 10)]


def test_carries_are_made_of_hot_customers_lines_alone(spark, sf_small):
    flow = TrainingFlow(read_table(spark, sf_small, "invoice_lines"), read_table(spark, sf_small, "desc_categories"),
                        FlowOptions(rows_per_chunk=100))
    assert flow.chunking.active
    plan = flow.changelog._jdf.queryExecution().executedPlan().toString()
    joins = re.findall(r"BroadcastHashJoin \[CustomerID#\d+\], \[_hk_0#\d+\], (\w+)", plan)
    # All lines go through the flow once; the carry of the customers' totals needs the cut ones.
    assert sorted(joins) == ["Inner", "LeftOuter"]
