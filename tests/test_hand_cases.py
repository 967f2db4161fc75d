"""Worked examples with known answers, on small rows built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillflow.operators import latency, scoring
from tillflow.operators.asof import online_feature_join
from tillflow.plans.training import FlowOptions, TrainingFlow

RAW = ("topic_partition int, topic_offset long, ingest_ts timestamp, src_file string, "
       "src_line long, InvoiceNo string, StockCode string, Description string, Quantity string, "
       "InvoiceDate string, UnitPrice string, CustomerID string, Country string")
LIVE = ("topic_partition int, topic_offset long, msg_ts timestamp, InvoiceNo long, "
        "InvoiceDate long, Quantity long, UnitPrice long, Description string, CustomerID string, "
        "Country string, currentTs long")
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def raw_lines(spark, rows, customer="1000001"):
    data = [(0, i, T0 + dt.timedelta(minutes=i), "f.csv", i + 1, inv, stock, desc, qty, date,
             price, customer, "UK") for i, (inv, stock, desc, qty, date, price) in enumerate(rows)]
    return spark.createDataFrame(data, RAW)


def categories(spark, pairs):
    return spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(pairs)],
                                 "row_no long, key string, value string")


def test_training_features_worked_example(spark):
    rows = [
        ("100", "A", "MUG", "4", "2021-01-01 10:00:00", "2.50"),
        ("101", "B", "LAMP ", "1", "1/2/2021 9:05", "20.00"),
        ("C102", "A", "MUG", "-1", "2021-01-03 10:00:00", "2.50"),
        ("103", "A", "MUG", "2", "2021-01-04 10:00:00", "3.00"),
        ("C104", "B", "LAMP ", "-1", "2021-01-05 10:00:00", "20.00"),
        ("105", "A", "null", "9", "2021-01-06 10:00:00", "2.50"),
        ("106", "C", "MUG", "1", "2021-01-07 10:00:00", "5.00"),
    ]
    flow = TrainingFlow(raw_lines(spark, rows), categories(spark, [("MUG", "0"), ("LAMP", "2")]))
    got = [r.asDict() for r in flow.changelog.orderBy("Count").collect()]
    assert [r["Count"] for r in got] == [1, 2, 3, 4, 5]
    assert [r["Sum"] for r in got] == pytest.approx([10, 30, 40, 55, 60])
    assert [r["Min"] for r in got] == pytest.approx([10, 10, 10, 10, 5])
    assert [r["Max"] for r in got] == pytest.approx([10, 20, 20, 20, 20])
    assert [r["Mean"] for r in got] == pytest.approx([10, 15, 40 / 3, 13.75, 12])
    assert [r["categ_0"] for r in got] == pytest.approx([10, 10, 10, 35 / 3, 10])
    assert [r["categ_2"] for r in got] == pytest.approx([0, 20, 20, 20, 20])
    assert [r["QuantityCanceled"] for r in got] == [0, 0, 1, 1, 0]
    dates = [r["InvoiceDate"].replace(tzinfo=None) for r in got]
    assert dates == [dt.datetime(2021, 1, 1, 10), dt.datetime(2021, 1, 2, 9, 5),
                     dt.datetime(2021, 1, 1, 10), dt.datetime(2021, 1, 1, 10),
                     dt.datetime(2021, 1, 7, 10)]
    assert {r["Churn"] for r in got} <= {0, 1}


def test_training_chunked_equals_plain(spark):
    rows = [(str(100 + i), "ABC"[i % 3], ["MUG", "LAMP "][i % 2], str((i % 5) - 1),
             f"2021-01-{1 + i % 28:02d} 10:00:00", f"{1 + i % 4}.25") for i in range(60)]
    lines = raw_lines(spark, rows)
    cats = categories(spark, [("MUG", "0"), ("LAMP", "2")])
    plain = TrainingFlow(lines, cats).changelog.orderBy("Count").collect()
    chunked_flow = TrainingFlow(lines, cats, FlowOptions(rows_per_chunk=7))
    chunked = chunked_flow.changelog.orderBy("Count").collect()
    assert chunked_flow.chunking.active
    assert plain == chunked


def test_negative_amount_keeps_max_at_zero(spark):
    flow = TrainingFlow(raw_lines(spark, [("1", "A", "MUG", "1", "2021-01-01 10:00:00", "-5.00")]),
                        categories(spark, [("MUG", "0")]))
    row = flow.changelog.first()
    assert (row["Min"], row["Max"]) == (-5.0, 0.0)


def live_events(spark, rows):
    data = [(0, i, T0 + dt.timedelta(seconds=i), 10000 + i, 1715731200 + i, q, p, d, "1000001",
             "UK", 1717200000000 + i) for i, (q, p, d) in enumerate(rows)]
    return spark.createDataFrame(data, LIVE)


def test_decode_one_hot(spark):
    df = spark.createDataFrame(
        [([0.0, 1.0, 0.0, 0.0, 1.0] + [0.0] * 6,), ([0.0, 0.9] + [0.0] * 9,)], "r array<double>")
    got = [r[0] for r in df.select(scoring.decode_one_hot(F.col("r"))).collect()]
    assert got == [4.0, 0.0]


def test_unknown_customer_gets_zero_features(spark):
    events = spark.createDataFrame([(0, 1, "nobody")], "topic_partition int, topic_offset long, CustomerID string")
    table = spark.createDataFrame([], "CustomerID string, Count long, Sum double, Min double, "
                                      "Max double, Mean double, categ_0 double, categ_1 double, "
                                      "categ_2 double, categ_3 double, categ_4 double, "
                                      "QuantityCanceled int, Churn int")
    row = online_feature_join(events, table).first().asDict()
    assert row["CustomerID"] == "nobody"
    assert all(row[c] == 0 for c in row if c not in ("topic_partition", "topic_offset", "CustomerID"))


SCORED = "topic_partition int, topic_offset long, msg_ts timestamp, currentTs long, predictionTs long"


def test_event_time_fallbacks(spark):
    ms = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=7)
    df = spark.createDataFrame(
        [(0, 0, ms, None, 10), (1, 0, ms, 9, 10), (1, 1, ms, -1, 10)], SCORED)
    got = {(r["topic_partition"], r["topic_offset"]): r["event_ms"]
           for r in latency.event_time(df).collect()}
    assert got == {(0, 0): 7, (1, 0): 9, (1, 1): 9}


def test_grace_rule_replay(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    seconds = [0, 30, 600, 610, 20, 290, 310]
    rows = [(0, i, base + dt.timedelta(seconds=i), s * 1000, s * 1000 + 5)
            for i, s in enumerate(seconds)]
    graced = latency.grace_filter(latency.event_time(spark.createDataFrame(rows, SCORED)))
    dropped = sorted(r["event_ms"] // 1000 for r in graced.filter("dropped").collect())
    assert dropped == [20, 290]
    windows = latency.latency_windows(latency.kept_rows(graced)).collect()
    counts = {int(r["window_start"].timestamp()): r["count"] for r in windows}
    assert counts == {0: 2, 300: 1, 600: 2}


def test_range_query_is_inclusive(spark):
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    windows = spark.createDataFrame(
        [(epoch + dt.timedelta(seconds=s), 1, 1, 1.0) for s in (0, 60, 120)],
        "window_start timestamp, count long, sum long, avgTime double")
    got = [int(r["window_start"].timestamp()) for r in latency.range_query(windows, 1000, 120000).collect()]
    assert got == [60, 120]
