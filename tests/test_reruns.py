"""Repeated and restarted jobs lose no row and repeat none (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillflow.functions.parse import invoice_date_epoch
from tillflow.functions.times import iso_instant, utc_day
from tillflow.operators.scoring import SegmentModel, load_model, model_rows
from tillflow.plans.feature_job import FeatureJobArgs, run_feature_job
from tillflow.session import new_work_dir

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"


def _export(spark, folder, name, invoices):
    lines = [HEADER] + [f"{i},A,MUG,1,2021-01-01 10:00:00,2.50,c1,UK" for i in invoices]
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(("\n".join(lines) + "\n").encode())
    out.close()


def test_feature_job_twice_writes_once(spark, sf_small):
    out = new_work_dir(spark, "feature_job")
    args = FeatureJobArgs(f"{sf_small}/invoice_lines.parquet", f"{sf_small}/live_events.parquet",
                          f"{sf_small}/desc_categories.parquet", f"{out}/training", f"{out}/live")
    counts = []
    for _ in range(2):
        result = run_feature_job(spark, args)
        counts.append((result.count(), spark.read.parquet(f"{out}/training/quarantine").count()))
    assert counts[0] == counts[1] and counts[0][0] > 0


def test_refit_under_the_same_name_replaces_all_centers(spark):
    table = new_work_dir(spark, "models")
    for centers in [((0, (1.0,)), (1, (2.0,)), (2, (3.0,))), ((0, (7.0,)), (1, (8.0,)))]:
        model_rows(SegmentModel("m", centers), spark).write.mode("append").parquet(table)
    assert load_model(spark.read.parquet(table), "m").centers == ((0, (7.0,)), (1, (8.0,)))


def test_dates_do_not_follow_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("2024-03-10 02:30:00",), ("3/10/2024 2:30",), ("2024-02-30 1:0:0",)], "t string")
        epochs = [r[0] for r in rows.select(invoice_date_epoch(F.col("t"))).collect()]
        assert epochs == [1710037800, 1710037800, None]
        moment = F.timestamp_seconds(F.lit(1710037800))
        text, day = spark.range(1).select(iso_instant(moment), utc_day(F.lit(1710037800000))).first()
        assert text == "2024-03-10T02:30:00Z" and str(day) == "2024-03-10"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
