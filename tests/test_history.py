"""Nightly runs, snapshots at many dates and churn labels."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sql_check import assert_same
from tillflow.operators.scoring import load_model
from tillflow.plans.history import (churn_training_set, churn_training_set_from_tables, month_starts,
                                    segment_transitions_monthly_from_tables)
from tillflow.plans.nightly import NightlyJob, read_days, run_night
from tillflow.plans.retail_queries import customer_features_asof_from_tables, training_flow
from tillflow.plans.serving import score_events
from tillflow.session import new_work_dir
from tillflow.tables import read_table

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def tables(spark, sf_small):
    return {name: read_table(spark, sf_small, name) for name in ("invoice_lines", "live_events", "desc_categories", "segment_model")}


def test_nights_give_the_same_rows_singly_skipped_and_run_again(spark, sf_small, tables):
    job, model = NightlyJob(new_work_dir(spark, "nightly_test")), load_model(tables["segment_model"], "segments_a")
    run = lambda *days: [run_night(tables["invoice_lines"], tables["live_events"], tables["desc_categories"], model, job,
                                   dt.date(2024, 6, day)) for day in days]
    run(2, 3, 5)
    first = read_days(spark, job.predictions).toPandas()
    for day in (2, 3, 5):
        midnight = dt.datetime(2024, 6, day, tzinfo=UTC)
        table = customer_features_asof_from_tables(spark, sf_small, midnight)
        assert_same(read_days(spark, job.features, midnight.date()).toPandas(), table.toPandas())
        start = int(midnight.timestamp() * 1000)
        events = tables["live_events"].filter(F.col("currentTs").between(start, start + 86_399_999))
        want = score_events(events, table, model, None).toPandas()
        found = first[first["run_day"] == midnight.date()].drop(columns="run_day")
        assert len(found) > 0
        assert_same(found, want[found.columns])
    run(3)
    assert_same(read_days(spark, job.predictions).toPandas(), first)


def test_snapshots_equal_those_of_single_dates(spark, sf_small):
    found = churn_training_set_from_tables(spark, sf_small).drop("Churn").persist()
    for cutoff in (dt.datetime(2023, 2, 1, tzinfo=UTC), dt.datetime(2023, 12, 1, tzinfo=UTC), dt.datetime(2024, 9, 1, tzinfo=UTC)):
        want = customer_features_asof_from_tables(spark, sf_small, cutoff).drop("Churn")
        assert_same(found.filter(F.col("cutoff") == F.lit(cutoff)).drop("cutoff").toPandas(), want.toPandas())
    assert found.select("cutoff").distinct().count() == 20


def test_churn_labels(spark, sf_small, tables):
    """Labels against a join of all customers' purchases, and late lines change nothing else."""
    cutoffs = month_starts((2023, 2), (2024, 9))
    found = churn_training_set_from_tables(spark, sf_small).toPandas()
    flow = training_flow(spark, sf_small)
    bought = flow.valid.filter("_qty > 0").select("CustomerID", "_date_ts").toPandas()
    dates = bought.groupby("CustomerID")["_date_ts"].apply(list).to_dict()
    for r in found.itertuples():
        end = r.cutoff + dt.timedelta(days=90)
        assert r.Churn == (not any(r.cutoff <= d < end for d in dates[r.CustomerID]))
    assert 0 < found["Churn"].mean() < 1
    lines, cats, cut = tables["invoice_lines"], tables["desc_categories"], cutoffs[8:9]
    arrived = lines.filter(F.col("ingest_ts") <= F.lit(cut[0]))
    early, late = (churn_training_set(part, cats, cut).drop("Churn").toPandas() for part in (arrived, lines))
    assert_same(early, late)


def test_customers_leave_a_month_as_they_enter_the_next(spark, sf_small):
    moves = segment_transitions_monthly_from_tables(spark, sf_small).toPandas()
    months = sorted(moves["month"].unique())
    assert (moves[moves["month"] == months[0]]["from_segment"] == -1).all()
    for month, following in zip(months, months[1:]):
        entering = moves[(moves["month"] == following) & (moves["from_segment"] >= 0)].groupby("from_segment")["customers"].sum()
        leaving = moves[moves["month"] == month].groupby("to_segment")["customers"].sum()
        assert entering.to_dict() == leaving.to_dict()
    last = customer_features_asof_from_tables(spark, sf_small, dt.datetime(2025, 1, 1, tzinfo=UTC))
    assert moves[moves["month"] == months[-1]]["customers"].sum() == last.count()
