"""Approximate answers stay within their stated error of the exact ones."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from tillflow.plans import retail_queries as Q


def test_distinct_customers_per_day_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = {r["day"]: (r["lines"], r["customers_approx"])
           for r in Q.distinct_customers_per_day_approx_from_tables(spark, d).collect()}
    live = (spark.read.parquet(os.path.join(d, "live_events.parquet"))
            .dropDuplicates(["topic_partition", "topic_offset"])
            .filter(~F.col("Description").isin("", "null") & ~F.col("CustomerID").isin("", "null")))
    exact = {r["day"]: (r["lines"], r["customers"]) for r in live.groupBy(
        F.to_date(F.timestamp_millis("currentTs")).alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("CustomerID").alias("customers")).collect()}
    assert set(got) == set(exact)
    for day, (lines, approx) in got.items():
        assert lines == exact[day][0]
        assert abs(approx - exact[day][1]) <= max(1, 0.05 * exact[day][1])


def test_latency_quantiles_within_rank_tolerance(spark, data_root):
    from tillflow.operators.latency import event_time, grace_filter, kept_rows
    d = os.path.join(data_root, "sf0.01")
    got = {r["window_start"]: r for r in Q.latency_quantiles_per_minute_from_tables(spark, d).collect()}
    kept = kept_rows(grace_filter(event_time(spark.read.parquet(os.path.join(d, "scored_events.parquet")))))
    lat = (kept.select(F.timestamp_millis("window_start_ms").alias("w"),
                       (F.col("predictionTs") - F.col("currentTs")).alias("l"))
           .groupBy("w").agg(F.sort_array(F.collect_list("l")).alias("ls")).collect())
    assert len(lat) == len(got)
    for r in lat:
        values, row = r["ls"], got[r["w"]]
        n = len(values)
        assert row["count"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)


def test_latency_report_is_the_range_query_as_json(spark, data_root):
    import json
    d = os.path.join(data_root, "sf0.01")
    report = Q.latency_report_from_tables(spark, d).collect()
    assert len(report) == 1 and report[0]["lo"] == Q.DEFAULT_LO_MS
    items = json.loads(report[0]["report"])
    windows = Q.metrics_range_query_from_tables(spark, d).collect()
    assert len(items) == len(windows) > 0
    for item, w in zip(items, windows):
        assert item["timestamp"] == w["window_start"].strftime("%Y-%m-%dT%H:%M:%SZ")
        assert (item["count"], item["sum"]) == (w["count"], w["sum"])
        assert math.isclose(item["avgTime"], w["avgTime"])
    empty = Q.latency_report_from_tables(spark, d, lo_ms=2, hi_ms=1).first()
    assert json.loads(empty["report"]) == []
