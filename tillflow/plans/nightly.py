"""The nightly run: bring the stored feature table up to date, then score the day's live events.

The run of a day D first takes the invoice lines that arrived since the last night before D, up
to midnight at the start of D, and continues the customers' totals with them.  It stores the
feature table of that midnight and scores the events produced on D from it.

Each run adds its results as one commit for its day and deletes nothing; readers take the
newest commit of each day, so running a day again replaces that day's rows and no others.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.times import utc_day
from tillflow.operators import asof, clean, scoring
from tillflow.operators.features import SERVED_FEATURES, current_rows
from tillflow.plans.training import FLOW_TOTAL_KEYS, FlowOptions, FlowTotals, TrainingFlow
from tillflow.session import new_work_dir
from tillflow.streaming.commit import commit_batch, commits, run_of
from tillflow.tables import read_table

# On these days a run stores the totals of all keys, on others those that changed.
WHOLE_EVERY = 7
PREDICTION_COLUMNS = ["run_day", "topic_partition", "topic_offset", "CustomerID", *SERVED_FEATURES, "prediction"]


@dataclass(frozen=True)
class NightlyJob:
    """The folder that holds the run's tables, and its parameters."""

    root: str
    flow: FlowOptions = field(default_factory=FlowOptions)

    @property
    def features(self) -> str:
        return f"{self.root}/features"

    @property
    def predictions(self) -> str:
        return f"{self.root}/predictions"


def _newest_runs(spark: SparkSession, table: str) -> dict[int, str]:
    """The folder of each day's newest commit, by day number."""
    return {int(name.split("_")[-1]): f"{table}/{name}" for name in commits(spark, table)}


def read_days(spark: SparkSession, table: str, day: dt.date | None = None) -> DataFrame:
    """The newest rows of every day of a nightly table, or those of one day."""
    runs = _newest_runs(spark, table)
    return spark.read.parquet(*([runs[day.toordinal()]] if day else runs.values()))


def _totals(spark: SparkSession, table: str, key: list[str], runs: dict[int, str]) -> DataFrame | None:
    """The newest totals of each key after some nights, given the run that completed each."""
    whole = max((night for night in runs if night % WHOLE_EVERY == 0), default=0)
    wanted = tuple(f"_{run}_{night}" for night, run in runs.items() if night >= whole)
    paths = [f"{table}/{name}" for name in commits(spark, table) if name.endswith(wanted)]
    if not paths:
        return None
    rows = spark.read.parquet(*paths)
    others = [c for c in rows.columns if c not in [*key, "night"]]
    newest = rows.groupBy(*key).agg(F.max_by(F.struct(*others), "night").alias("_row"))
    return newest.select(*key, *[F.col(f"_row.{c}").alias(c) for c in others])


def store_feature_table(lines: DataFrame, categories: DataFrame, job: NightlyJob, day: dt.date, run: str) -> None:
    """Carry the totals on to midnight at the start of ``day`` and store the feature table."""
    spark, night = lines.sparkSession, day.toordinal()
    midnight = lambda n: F.lit(dt.datetime.combine(dt.date.fromordinal(n), dt.time(), dt.timezone.utc))
    state = {name: f"{job.root}/totals/{name}" for name in FLOW_TOTAL_KEYS}
    # Only nights whose run got this far are continued from.
    earlier = {n: run_of(path) for n, path in _newest_runs(spark, f"{job.root}/nights").items() if n < night}
    arrived = lines.filter(F.col("ingest_ts") <= midnight(night))
    if earlier:
        arrived = arrived.filter(F.col("ingest_ts") > midnight(max(earlier)))
    before = FlowTotals(**{name: _totals(spark, state[name], key, earlier) for name, key in FLOW_TOTAL_KEYS.items()})
    flow = TrainingFlow(arrived, categories, job.flow, before=before).persist()
    after = flow.totals
    for name, key in FLOW_TOTAL_KEYS.items():
        changed, old = getattr(after, name), getattr(before, name)
        if night % WHOLE_EVERY == 0 and old is not None:
            changed = changed.unionByName(old.join(changed.select(*key), key, "left_anti"))
        commit_batch(changed.withColumn("night", F.lit(night)), state[name], night, run)
    flow.unpersist()
    customers = _totals(spark, state["customers"], FLOW_TOTAL_KEYS["customers"], earlier | {night: run})
    commit_batch(current_rows(customers, job.flow.seed), job.features, night, run)
    commit_batch(spark.range(1), f"{job.root}/nights", night, run)


def run_night(lines: DataFrame, events: DataFrame, categories: DataFrame, model: scoring.SegmentModel,
              job: NightlyJob, day: dt.date) -> None:
    """Store the feature table of a midnight and score the distinct events of the day after it."""
    spark, run = lines.sparkSession, uuid.uuid4().hex
    store_feature_table(lines, categories, job, day, run)
    table = read_days(spark, job.features, day)
    produced = events.filter(utc_day(F.col("currentTs")) == F.lit(day)).select(*clean.MESSAGE_KEY, "CustomerID")
    scored = scoring.score(clean.distinct_messages(asof.online_feature_join(produced, table), ["CustomerID"]), model)
    rows = scored.withColumn("run_day", F.lit(day)).withColumn("prediction", F.col("segment").cast("double"))
    commit_batch(rows.select(*PREDICTION_COLUMNS), job.predictions, day.toordinal(), run)


def nightly_scoring_run_from_tables(spark: SparkSession, tables_dir: str, model_name: str = "segments_a") -> DataFrame:
    """Run every day on which live events were produced, in order; all days' predictions."""
    events = read_table(spark, tables_dir, "live_events")
    tables = [read_table(spark, tables_dir, name) for name in ("invoice_lines", "desc_categories", "segment_model")]
    model = scoring.load_model(tables[2], model_name)
    job = NightlyJob(new_work_dir(spark, "nightly"))
    days = events.select(utc_day(F.col("currentTs")).alias("day")).distinct().orderBy("day").collect()
    for row in days:
        run_night(tables[0], events, tables[1], model, job, row["day"])
    return read_days(spark, job.predictions)
