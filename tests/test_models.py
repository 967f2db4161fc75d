"""Segment scoring and Lloyd's rounds against a direct numpy computation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tillflow.operators.features import MODEL_INPUTS
from tillflow.operators.scoring import SegmentModel, fit, members, refine, score


def _points(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    blobs = rng.normal(size=(n, 6)) + np.repeat(rng.uniform(0, 20, size=(4, 6)), n // 4, axis=0)
    return spark.createDataFrame([tuple(map(float, p)) for p in blobs],
                                 ", ".join(f"{c} double" for c in MODEL_INPUTS)), blobs


def _assign(pts, centers):
    d = ((pts[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    return d.argmin(axis=1)


def test_nearest_center_ties_go_to_lowest_segment(spark):
    model = SegmentModel("m", ((0, (1.0,) * 6), (1, (1.0,) * 6), (2, (5.0,) * 6)))
    df = spark.createDataFrame([(1.0,) * 6, (3.0,) * 6], ", ".join(f"{c} double" for c in MODEL_INPUTS))
    assert [r["segment"] for r in score(df, model).collect()] == [0, 0]


def test_refine_matches_numpy_lloyd(spark):
    df, pts = _points(spark)
    start = pts[:5].copy()
    model = SegmentModel("m", tuple((i, tuple(c)) for i, c in enumerate(start)))
    got = refine(df, model, 4)
    centers = start.copy()
    for _ in range(4):
        a = _assign(pts, centers)
        for k in range(len(centers)):
            if (a == k).any():
                centers[k] = pts[a == k].mean(axis=0)
    assert np.allclose(np.array([c for _, c in got.centers]), centers, rtol=1e-9)


def test_fit_reaches_a_fixed_point(spark):
    df, pts = _points(spark)
    model = SegmentModel("m", tuple((i, tuple(c)) for i, c in enumerate(pts[:6])))
    fitted = fit(df, model, "fitted")
    centers = np.array([c for _, c in fitted.centers])
    a = _assign(pts, centers)
    for k in range(len(centers)):
        if (a == k).any():
            assert np.allclose(pts[a == k].mean(axis=0), centers[k], rtol=1e-6)
    counts = {r["segment"]: r["members"] for r in members(df, fitted, MODEL_INPUTS).collect()}
    assert sum(counts.values()) == len(pts)
    start_cost = ((pts - pts[:6][_assign(pts, pts[:6])]) ** 2).sum()
    assert ((pts - centers[a]) ** 2).sum() <= start_cost
    assert df.select(F.count("*")).first()[0] == len(pts)


def test_caller_model_in_arrow_batches_matches_builtin_scoring(spark):
    from tillflow.operators.scoring import score_with_model
    df, pts = _points(spark, n=200)
    centers = pts[:11].copy()
    model = SegmentModel("m", tuple((i, tuple(c)) for i, c in enumerate(centers)))

    def make_predict_fn():
        def predict(x):
            d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
            reply = np.zeros((len(x), 11))
            reply[np.arange(len(x)), d.argmin(axis=1)] = 1.0
            return reply
        return predict
    scored, quarantine = score_with_model(df.withColumn("id", F.monotonically_increasing_id()),
                                          make_predict_fn)
    builtin = score(df.withColumn("id", F.monotonically_increasing_id()), model)
    got = {r["id"]: r["prediction"] for r in scored.collect()}
    want = {r["id"]: float(r["segment"]) for r in builtin.collect()}
    assert got == want and quarantine.count() == 0


def test_reply_json_is_read(spark):
    from tillflow.operators.scoring import decode_one_hot, reply_predictions
    df = spark.createDataFrame([('{"predictions": [[0,0,1,0,0,0,0,0,0,0,0]]}',)], "r string")
    assert df.select(decode_one_hot(reply_predictions(F.col("r")))).first()[0] == 2.0


def test_fit_on_customer_features_beats_served_and_refined_models(spark, sf_small):
    from tillflow.operators.scoring import load_model
    from tillflow.plans import retail_queries as Q
    from tillflow.tables import read_table
    pts = np.array([[r[c] for c in MODEL_INPUTS]
                    for r in Q.customer_features_latest_from_tables(spark, sf_small).collect()])

    def cost(centers):
        return ((pts - centers[_assign(pts, centers)]) ** 2).sum()
    fitted = Q.segment_model_fit_from_tables(spark, sf_small).orderBy("segment").collect()
    refined = Q.segment_lloyd_refine_from_tables(spark, sf_small).orderBy("segment").collect()
    served = load_model(read_table(spark, sf_small, "segment_model"), "segments_a")
    fit_centers = np.array([r["center"] for r in fitted])
    assert sum(r["members"] for r in fitted) == len(pts)
    a = _assign(pts, fit_centers)
    for k, r in enumerate(fitted):
        if r["members"]:
            assert np.allclose(pts[a == k].mean(axis=0), fit_centers[k], rtol=1e-6)
    assert cost(fit_centers) <= cost(np.array([c for _, c in served.centers])) + 1e-6
    assert cost(fit_centers) <= 1.5 * cost(np.array([r["center"] for r in refined]))
