"""Entry point of the feature job: run the training flow, the live flow or both.

Each enabled flow reads its own input, keeps its own state and writes its own
feature changelog (and the training flow its quarantine) as Parquet.  A repeated run
adds only rows that the outputs lack.

    python -m tillflow.plans.feature_job --training-input ... --live-input ... \
        --categories ... --training-output ... --live-output ... [--no-training] [--no-live]
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.features import FEATURE_COLUMNS, FEATURE_SCHEMA
from tillflow.plans.live import LiveFlow
from tillflow.plans.training import FlowOptions, TrainingFlow
from tillflow.sources.topic import append_new


@dataclass(frozen=True)
class FeatureJobArgs:
    training_input: str
    live_input: str
    categories: str
    training_output: str
    live_output: str
    run_training: bool = True
    run_live: bool = True
    seed: int = 42


def parse_args(argv: list[str] | None = None) -> FeatureJobArgs:
    p = argparse.ArgumentParser(description="Compute customer feature changelogs.")
    p.add_argument("--training-input", required=True)
    p.add_argument("--live-input", required=True)
    p.add_argument("--categories", required=True)
    p.add_argument("--training-output", required=True)
    p.add_argument("--live-output", required=True)
    p.add_argument("--training", dest="run_training", action=argparse.BooleanOptionalAction, default=True)
    p.add_argument("--live", dest="run_live", action=argparse.BooleanOptionalAction, default=True)
    p.add_argument("--seed", type=int, default=42)
    a = p.parse_args(argv)
    return FeatureJobArgs(a.training_input, a.live_input, a.categories, a.training_output,
                          a.live_output, a.run_training, a.run_live, a.seed)


def run_feature_job(spark: SparkSession, args: FeatureJobArgs) -> DataFrame:
    """Run the enabled flows, write each output, and return them read back with a
    ``flow`` column ('training' or 'live')."""
    options = FlowOptions(seed=args.seed)
    categories = spark.read.parquet(args.categories)
    outputs = []
    if args.run_training:
        flow = TrainingFlow(spark.read.parquet(args.training_input), categories, options).persist()
        append_new(flow.changelog, f"{args.training_output}/features", ["CustomerID", "Count"])
        append_new(flow.quarantine, f"{args.training_output}/quarantine",
                   ["topic_partition", "topic_offset", "reason"])
        flow.unpersist()
        outputs.append(spark.read.parquet(f"{args.training_output}/features")
                       .select(*FEATURE_COLUMNS).withColumn("flow", F.lit("training")))
    if args.run_live:
        live = LiveFlow(spark.read.parquet(args.live_input), categories, options)
        append_new(live.changelog, f"{args.live_output}/features", ["CustomerID", "Count"])
        outputs.append(spark.read.parquet(f"{args.live_output}/features")
                       .select(*FEATURE_COLUMNS).withColumn("flow", F.lit("live")))
    if not outputs:
        return spark.createDataFrame([], FEATURE_SCHEMA + ", flow string")
    result = outputs[0]
    for other in outputs[1:]:
        result = result.unionByName(other)
    return result


def main(argv: list[str] | None = None) -> None:
    from tillflow.session import build_session
    args = parse_args(argv)
    run_feature_job(build_session(app_name="feature_job"), args)


if __name__ == "__main__":
    main()
