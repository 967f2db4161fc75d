"""Suggestions, skew and topic health against direct computations."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sql_check import assert_same
from tillflow.operators.category import category_dimension
from tillflow.operators.distribution import largest_gap, smallest_covering
from tillflow.operators.features import FEATURE_SCHEMA
from tillflow.operators.scoring import load_model
from tillflow.plans.comparisons import (COMPARED_FEATURES, category_suggestions_from_tables, live_flow_repair_impact_from_tables,
                                        prediction_topic_health_daily_from_tables, train_serve_skew, train_serve_skew_from_tables)
from tillflow.plans import retail_queries as Q
from tillflow.plans.retail_queries import (customer_features_latest_from_tables, late_event_filter_from_tables,
                                           unknown_descriptions_from_tables)
from tillflow.tables import read_table


def test_suggested_categories(spark, sf_small):
    found = category_suggestions_from_tables(spark, sf_small).toPandas()
    unknown = unknown_descriptions_from_tables(spark, sf_small).select("description", "lines")
    assert_same(found[["description", "lines"]], unknown.toPandas())
    same = found[found["description"].str.upper() == found["match_key"].str.upper()]
    assert len(same) and (same["similarity"] == 1).all() and found["category"].notna().all()


@pytest.mark.parametrize("rows_per_chunk", [2_000_000, 7])
def test_quantiles_and_gaps(spark, rows_per_chunk):
    rng = np.random.default_rng(3)
    values = pd.DataFrame({"g": rng.choice(["a", "b"], 300), "v": rng.integers(-40, 40, 300)})
    found = smallest_covering(spark.createDataFrame(values), ["g"], "v", 95, rows_per_chunk).collect()
    for g, v in found:
        ordered = np.sort(values["v"][values["g"] == g])
        assert v == ordered[int(np.ceil(len(ordered) * 95 / 100)) - 1]
    t, l = np.round(rng.normal(0, 1, 100), 1), np.round(rng.normal(0.4, 2, 100), 1)
    rows = pd.DataFrame({"feature": "x", "value": np.concatenate((t, l)), "side": [1] * 100 + [-1] * 100})
    gap = largest_gap(spark.createDataFrame(rows), rows_per_chunk).first()["distance"]
    assert gap == pytest.approx(max(abs((t <= v).mean() - (l <= v).mean()) for v in np.concatenate((t, l))))


def test_no_common_customers(spark):
    none = spark.createDataFrame([], FEATURE_SCHEMA)
    found = train_serve_skew(none, none).collect()
    assert sorted(r["feature"] for r in found) == sorted(COMPARED_FEATURES)
    assert {tuple(r)[1:] for r in found} == {(0, None, None, None)}


def test_topic_health(spark, sf_small):
    found = prediction_topic_health_daily_from_tables(spark, sf_small).toPandas()
    table = read_table(spark, sf_small, "scored_events")
    assert found["messages"].sum() + found["redelivered"].sum() == table.count()
    rows = table.dropDuplicates(["topic_partition", "topic_offset"]).join(
        late_event_filter_from_tables(spark, sf_small), ["topic_partition", "topic_offset"]).toPandas()
    rows["day"] = rows["msg_ts"].dt.date
    for (day, model), group in rows.groupby(["day", "model_name"]):
        row = found[(found["day"] == day) & (found["model_name"] == model)].iloc[0]
        good = group[group["currentTs"] >= 0]
        took = np.sort(good["predictionTs"] - good["currentTs"])
        assert (row["messages"], row["bad_clock"], row["skewed"], row["late"]) == (
            len(group), len(group) - len(good), (took < 0).sum(), group["dropped"].sum())
        assert row["avg_latency"] == pytest.approx(took.mean())
        assert row["p95_latency"] == took[int(np.ceil(len(took) * 95 / 100)) - 1]


def test_models_that_disagree(spark, sf_small):
    """Disagreements per minute from each model's own replay."""
    keys = ["topic_partition", "topic_offset"]
    models = [r[0] for r in read_table(spark, sf_small, "segment_model").select("model_name").distinct().collect()]
    one, two = (Q.score_events_replay_from_tables(spark, sf_small, m).select(*keys, "currentTs", F.col("prediction").alias(f"p{i}")).toPandas()
                for i, m in enumerate(models))
    both = one.merge(two.drop(columns="currentTs"), on=keys)
    both["window_start"] = pd.to_datetime(both["currentTs"] // 60_000 * 60_000, unit="ms")
    both["differ"] = both["p0"] != both["p1"]
    want = both.groupby("window_start")["differ"].agg(["size", "sum", "mean"]).reset_index()
    found = Q.score_events_by_model_replay_from_tables(spark, sf_small).toPandas()
    assert_same(found, want.set_axis(found.columns, axis=1))
    assert 0 < found["disagreements"].sum() < found["events"].sum()
