"""Segmentation models: nearest-center scoring, the one-hot reply reader, and
center refinement (Lloyd's rounds) as distributed aggregations."""

from __future__ import annotations

import time
import warnings
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.features import MODEL_INPUTS

# A model is a short list of centers; loading more than this many is refused.
MAX_SEGMENTS = 4096


@dataclass(frozen=True)
class SegmentModel:
    """Centers by segment number; each center lists the six model inputs."""

    name: str
    centers: tuple[tuple[int, tuple[float, ...]], ...]


def load_model(models: DataFrame, model_name: str) -> SegmentModel:
    """Read one model's centers to the driver (at most MAX_SEGMENTS rows).  Where the table
    has a ``version`` column, the newest version of the model counts."""
    named = models.filter(F.col("model_name") == model_name)
    if "version" in models.columns:
        newest = named.agg(F.max("version")).first()[0]
        named = named.filter(F.col("version").eqNullSafe(F.lit(newest)))
    rows = (named.select("segment", "center").dropDuplicates(["segment"])
            .orderBy("segment").limit(MAX_SEGMENTS + 1).collect())
    if not rows:
        raise ValueError(f"segmentation model {model_name!r} has no centers")
    if len(rows) > MAX_SEGMENTS:
        raise ValueError(f"segmentation model {model_name!r} has too many centers")
    return SegmentModel(model_name, tuple((int(r["segment"]), tuple(float(x) for x in r["center"]))
                                          for r in rows))


def vector(cols: list[str] | None = None) -> list[Column]:
    return [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in (cols or MODEL_INPUTS)]


def nearest_center(model: SegmentModel, inputs: list[Column]) -> Column:
    """Struct (dist2, segment) of the nearest center; ties go to the lowest segment.

    The centers are literals in the expression, so scoring is a projection that
    stays in whole-stage codegen, with no join and no Python.
    """
    candidates = []
    for segment, center in model.centers:
        dist2 = None
        for x, c in zip(inputs, center):
            term = (x - F.lit(c)) * (x - F.lit(c))
            dist2 = term if dist2 is None else dist2 + term
        candidates.append(F.struct(dist2.alias("dist2"), F.lit(segment).alias("segment")))
    return F.array_min(F.array(*candidates))


def score(df: DataFrame, model: SegmentModel, inputs: list[Column] | None = None) -> DataFrame:
    """Add ``segment`` (int) and ``distance`` (Euclidean) of the nearest center."""
    best = nearest_center(model, inputs or vector())
    return (df.withColumn("_best", best)
            .withColumn("segment", F.col("_best.segment"))
            .withColumn("distance", F.sqrt(F.col("_best.dist2")))
            .drop("_best"))


def decode_one_hot(reply: Column, width: int = 11) -> Column:
    """The last index whose value is exactly 1.0 among the first ``width``, or 0.

    The serving job reads the model reply this way; it is not an argmax."""
    pos = F.array_position(F.reverse(F.slice(reply, 1, width)), F.lit(1.0))
    return F.when(pos == 0, F.lit(0.0)).otherwise((F.lit(width) - pos).cast("double"))


def read_replies(replies: DataFrame, reply_col: str = "reply", width: int = 11
                 ) -> tuple[DataFrame, DataFrame]:
    """Split model replies into (decoded, quarantine): replies shorter than ``width``
    cannot be read and go to quarantine; the others get ``prediction``."""
    short = F.coalesce(F.size(F.col(reply_col)), F.lit(-1)) < width
    decoded = (replies.filter(~short)
               .withColumn("prediction", decode_one_hot(F.col(reply_col), width))
               .drop(reply_col))
    quarantine = replies.filter(short).withColumn("reason", F.lit("short_reply"))
    return decoded, quarantine


def predict_payload(inputs: list[Column] | None = None) -> Column:
    """The model request body ``{"instances": [[Mean, categ_0, ..., categ_4]]}``."""
    vec = F.array(*(inputs or [F.col(c).cast("double") for c in MODEL_INPUTS]))
    return F.to_json(F.struct(F.array(vec).alias("instances")))


def lloyd_round(points: DataFrame, model: SegmentModel, inputs: list[str]) -> SegmentModel:
    """One round: assign points to the nearest center, move each center to the mean
    of its points (a distributed aggregation returning one row per segment);
    centers without points stay."""
    scored = score(points, model, [F.col(c) for c in inputs])
    sums = (scored.groupBy("segment")
            .agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in inputs])
            .collect())
    moved = {int(r["segment"]): tuple(float(r[c]) for c in inputs) for r in sums}
    return SegmentModel(model.name, tuple((s, moved.get(s, c)) for s, c in model.centers))


def members(points: DataFrame, model: SegmentModel, inputs: list[str]) -> DataFrame:
    """One row per segment: its center and the number of points nearest to it."""
    spark = points.sparkSession
    counts = (score(points, model, [F.col(c) for c in inputs])
              .groupBy("segment").agg(F.count(F.lit(1)).alias("members")))
    centers = spark.createDataFrame([(s, list(c)) for s, c in model.centers],
                                    "segment int, center array<double>")
    return (centers.join(counts, "segment", "left")
            .select("segment", "center", F.coalesce("members", F.lit(0)).cast("long").alias("members")))


def points_of(features_df: DataFrame, inputs: list[str] | None = None) -> DataFrame:
    """Model input vectors of customer feature rows."""
    cols = inputs or MODEL_INPUTS
    return features_df.select(*[F.col(c).cast("double").alias(c) for c in cols])


def refine(points: DataFrame, model: SegmentModel, rounds: int,
           inputs: list[str] | None = None) -> SegmentModel:
    """``rounds`` Lloyd rounds from ``model``'s centers."""
    cols = inputs or MODEL_INPUTS
    for _ in range(rounds):
        model = lloyd_round(points, model, cols)
    return model


def fit(points: DataFrame, start: SegmentModel, name: str, max_rounds: int = 500,
        inputs: list[str] | None = None, tol: float = 1e-12) -> SegmentModel:
    """Lloyd rounds from ``start`` until no center moves (or ``max_rounds``).

    Each round never raises the total squared distance, so the fitted model is at
    least as good as its start and as any fixed number of rounds from it; at the
    fixed point every center with members is the mean of its members."""
    cols = inputs or MODEL_INPUTS
    model = SegmentModel(name, start.centers)
    for _ in range(max_rounds):
        moved = lloyd_round(points, model, cols)
        if _same_centers(moved, model, tol):
            return moved
        model = moved
    warnings.warn(f"centers of {name!r} still moved after {max_rounds} rounds")
    return model


def _same_centers(a: SegmentModel, b: SegmentModel, tol: float) -> bool:
    for (_, ca), (_, cb) in zip(a.centers, b.centers):
        for x, y in zip(ca, cb):
            if abs(x - y) > tol * max(1.0, abs(x), abs(y)):
                return False
    return True


def model_rows(model: SegmentModel, spark) -> DataFrame:
    """A model as rows of the model table (model_name, segment, center, version).  The
    version is the time of the call in nanoseconds, so a later fit replaces an earlier one."""
    version = time.time_ns()
    return spark.createDataFrame([(model.name, s, list(c), version) for s, c in model.centers],
                                 "model_name string, segment int, center array<double>, version long")


def reply_predictions(reply_json: Column) -> Column:
    """``predictions[0]`` of a model server's JSON reply, as an array of doubles."""
    parsed = F.from_json(reply_json, "predictions array<array<double>>")
    return F.element_at(parsed["predictions"], 1)


def score_with_model(df: DataFrame, make_predict_fn, batch_size: int = 4096,
                     inputs: list[str] | None = None, width: int = 11) -> tuple[DataFrame, DataFrame]:
    """Score rows with a caller's model in Arrow batches and read its replies.

    ``make_predict_fn()`` is called once per Python worker and returns a function
    mapping an (n, 6) float array of model inputs to an (n, width) array of
    replies (for example a client of a model server, or a local model).  Replies
    are read with :func:`decode_one_hot`; rows whose reply is shorter than
    ``width`` go to the returned quarantine.  Returns (scored, quarantine)."""
    import numpy as np
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql.types import ArrayType, DoubleType

    from tillflow.session import ship_package
    ship_package(df.sparkSession)
    cols = inputs or MODEL_INPUTS

    def factory():
        model = make_predict_fn()

        def predict(batch):
            replies = model(np.asarray(batch, dtype=float))
            return np.asarray(replies, dtype=float)
        return predict

    udf = predict_batch_udf(factory, return_type=ArrayType(DoubleType()), batch_size=batch_size,
                            input_tensor_shapes=[[len(cols)]])
    replied = df.withColumn("_reply", udf(F.array(*vector(cols))))
    decoded, quarantine = read_replies(replied, "_reply", width)
    return decoded, quarantine
