"""Batch queries over a folder of input tables, one function per published query.

Each function takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns the query's DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions import parse, text
from tillflow.functions.times import utc_day
from tillflow.operators import category as cat_ops
from tillflow.operators import clean, features, ledger
from tillflow.plans.training import FlowOptions, TrainingFlow
from tillflow.tables import read_table


def training_flow(spark: SparkSession, tables_dir: str,
                  options: FlowOptions = FlowOptions()) -> TrainingFlow:
    return TrainingFlow(read_table(spark, tables_dir, "invoice_lines"),
                        read_table(spark, tables_dir, "desc_categories"), options)


def line_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each customer's raw lines arrived: at least one row for each feature row."""
    return read_table(spark, tables_dir, "invoice_lines").select("CustomerID", F.col("ingest_ts").alias("available_at"))


def raw_topic_dedup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per raw topic message; redelivered copies removed."""
    return clean.distinct_messages(read_table(spark, tables_dir, "invoice_lines"))


def drop_missing_keys_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines (copies included) whose Description and CustomerID are present."""
    return clean.drop_missing_keys(read_table(spark, tables_dir, "invoice_lines"))


def strip_cancel_prefix_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice numbers without their cancellation prefix, per message."""
    msgs = clean.distinct_messages(read_table(spark, tables_dir, "invoice_lines")
                                   .select("topic_partition", "topic_offset", "InvoiceNo"))
    return msgs.select("topic_partition", "topic_offset",
                       text.strip_cancel_prefix(F.col("InvoiceNo")).alias("InvoiceNo"))


def cast_raw_fields_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed Quantity and UnitPrice per message, with a validity flag."""
    msgs = clean.distinct_messages(read_table(spark, tables_dir, "invoice_lines")
                                   .select("topic_partition", "topic_offset", "Quantity", "UnitPrice"))
    return clean.cast_raw_fields(msgs)


def parse_invoice_date_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """InvoiceDate text parsed to UTC epoch seconds and timestamp, per message."""
    msgs = clean.distinct_messages(read_table(spark, tables_dir, "invoice_lines")
                                   .select("topic_partition", "topic_offset", "InvoiceDate"))
    ts = parse.invoice_date_ts(F.col("InvoiceDate"))
    return msgs.select("topic_partition", "topic_offset",
                       F.unix_seconds(ts).alias("invoice_epoch"), ts.alias("invoice_ts"))


def category_dim_load_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The description-to-category dimension."""
    return cat_ops.category_dimension(read_table(spark, tables_dir, "desc_categories"))


def category_key_conflicts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category CSV keys present more than once after stripping."""
    return cat_ops.category_key_conflicts(read_table(spark, tables_dir, "desc_categories"))


def quantity_ledger_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running purchased and cancelled quantity per (CustomerID, StockCode)."""
    return ledger.ledger_rows(training_flow(spark, tables_dir).ledger)


def net_positive_filter_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows whose running purchases exceed running cancellations."""
    return ledger.ledger_rows(ledger.net_positive(training_flow(spark, tables_dir).ledger))


def category_join_strict_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net-positive ledger rows with the category of their trimmed description."""
    acc = training_flow(spark, tables_dir).accepted
    return acc.select("topic_partition", "topic_offset", "CustomerID", "Description",
                      "InvoiceDate", "Quantity", "UnitPrice", "Category", "QuantityCanceled")


def line_amount_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature amount of each categorised ledger row."""
    acc = training_flow(spark, tables_dir).accepted
    return acc.select("topic_partition", "topic_offset", "CustomerID", "Category", "amount")


def customer_running_stats_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running Count, Min, Max, Sum and Mean of line amounts per customer."""
    stats = training_flow(spark, tables_dir).stats
    return stats.select("topic_partition", "topic_offset", "CustomerID", "Count", "Min", "Max",
                        "Sum", "Mean")


def category_running_avg_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running mean line amount per customer and category."""
    stats = training_flow(spark, tables_dir).stats
    return stats.select("topic_partition", "topic_offset", "CustomerID",
                        *[f"categ_{k}" for k in range(features.N_CATEGORIES)])


def cancelled_running_total_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running cancelled quantity per customer over each description's latest value."""
    stats = training_flow(spark, tables_dir).stats
    return stats.select("topic_partition", "topic_offset", "CustomerID",
                        F.col("_qc_total").cast("int").alias("QuantityCanceled"))


def training_features_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-customer feature changelog of the training flow."""
    return training_flow(spark, tables_dir).changelog


def churn_label_from_tables(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Seeded 0/1 churn placeholder per feature changelog row."""
    flow = training_flow(spark, tables_dir, FlowOptions(seed=seed))
    return flow.changelog.select("CustomerID", "Count", "Churn")


def customer_features_latest_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The online feature table: each customer's current feature row."""
    return training_flow(spark, tables_dir).latest


def customer_features_asof_from_tables(
        spark: SparkSession, tables_dir: str,
        cutoff: dt.datetime = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Each customer's features as they stood at ``cutoff`` (availability time)."""
    arrived = read_table(spark, tables_dir, "invoice_lines").filter(F.col("ingest_ts") <= F.lit(cutoff))
    return TrainingFlow(arrived, read_table(spark, tables_dir, "desc_categories")).latest


def ledger_final_state_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final purchased, cancelled and net quantity per (CustomerID, StockCode)."""
    lines = read_table(spark, tables_dir, "invoice_lines")
    typed = clean.typed_raw_fields(clean.drop_missing_keys(clean.distinct_messages(lines)))
    return ledger.ledger_final_state(typed.filter(F.col("_valid")))


def unknown_descriptions_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions on raw lines that the category dimension cannot resolve."""
    lines = clean.drop_missing_keys(clean.distinct_messages(
        read_table(spark, tables_dir, "invoice_lines")
        .select("topic_partition", "topic_offset", "Description", "CustomerID")))
    dim = cat_ops.category_dimension(read_table(spark, tables_dir, "desc_categories"))
    trimmed = lines.select(text.java_trim(F.col("Description")).alias("description"), "CustomerID")
    known = cat_ops.usable_categories(dim).select(F.col("key").alias("description"))
    unknown = trimmed.join(F.broadcast(known) if cat_ops.fits_broadcast(known) else known,
                           "description", "left_anti")
    return (unknown.groupBy("description")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("CustomerID").alias("customers")))


def raw_line_quarantine_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failed validation check per raw message."""
    msgs = clean.distinct_messages(read_table(spark, tables_dir, "invoice_lines"))
    dim = cat_ops.category_dimension(read_table(spark, tables_dir, "desc_categories"))
    typed = clean.typed_raw_fields(msgs)
    desc_ok = text.is_present(F.col("Description"))
    keys_ok = desc_ok & text.is_present(F.col("CustomerID"))
    with_cat = cat_ops.join_category_trimmed(typed, dim)
    reasons = F.array_union(
        F.filter(F.array(F.when(~keys_ok, F.lit("missing_key"))), lambda x: x.isNotNull()),
        F.array_union(clean.field_failures(with_cat),
                      F.filter(F.array(F.when(desc_ok & F.col("Category").isNull(),
                                              F.lit("no_category"))), lambda x: x.isNotNull())))
    return with_cat.select("topic_partition", "topic_offset", F.explode(reasons).alias("reason"))


# ---------------------------------------------------------------- live flow

def live_flow(spark: SparkSession, tables_dir: str, options: FlowOptions = FlowOptions()):
    from tillflow.plans.live import LiveFlow
    return LiveFlow(read_table(spark, tables_dir, "live_events"),
                    read_table(spark, tables_dir, "desc_categories"), options)


def live_features_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-customer feature changelog of the live flow."""
    return live_flow(spark, tables_dir).changelog


def quantity_ledger_live_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live flow's stateless per-line ledger."""
    from tillflow.plans.live import live_ledger_rows
    return live_ledger_rows(read_table(spark, tables_dir, "live_events"))


def category_join_default_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live ledger rows with net quantity > 0 and their untrimmed-description category."""
    from tillflow.plans.live import live_ledger_rows
    rows = ledger.net_positive(live_ledger_rows(read_table(spark, tables_dir, "live_events")))
    dim = cat_ops.category_dimension(read_table(spark, tables_dir, "desc_categories"))
    return cat_ops.join_category_exact(rows, dim).select(
        "topic_partition", "topic_offset", "CustomerID", "Description", "Category")


def timestamp_convert_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live lines' epoch-second dates and epoch-ms production times as timestamps."""
    msgs = clean.distinct_messages(read_table(spark, tables_dir, "live_events")
                                   .select("topic_partition", "topic_offset", "InvoiceDate", "currentTs"))
    return msgs.select("topic_partition", "topic_offset",
                       F.timestamp_seconds("InvoiceDate").alias("invoice_ts"),
                       F.timestamp_millis("currentTs").alias("current_ts"))


def distinct_customers_per_day_approx_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and approximate distinct customers per UTC day of the live feed."""
    msgs = clean.distinct_messages(clean.drop_missing_keys(
        read_table(spark, tables_dir, "live_events")
        .select("topic_partition", "topic_offset", "Description", "CustomerID", "currentTs")))
    return (msgs.groupBy(utc_day(F.col("currentTs")).alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.approx_count_distinct("CustomerID", 0.01).alias("customers_approx")))


# ---------------------------------------------------------------- serving

DEFAULT_MODEL = "segments_a"


def load_named_model(spark: SparkSession, tables_dir: str, model_name: str):
    from tillflow.operators.scoring import load_model
    return load_model(read_table(spark, tables_dir, "segment_model"), model_name)


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_flow(spark, tables_dir).latest


def online_feature_join_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each live message with its customer's current 12 features (zeros if unknown)."""
    from tillflow.operators.asof import online_feature_join
    events = read_table(spark, tables_dir, "live_events").select(
        "topic_partition", "topic_offset", "CustomerID")
    # Copies share their customer: drop them within the join's customer partitioning.
    return clean.distinct_messages(online_feature_join(events, _latest(spark, tables_dir)),
                                   ["CustomerID"])


def feature_asof_join_from_tables(spark: SparkSession, tables_dir: str,
                                  inclusive: bool = True) -> DataFrame:
    """Each live message with the newest feature row available at its production time."""
    from tillflow.operators.asof import feature_asof_join
    events = read_table(spark, tables_dir, "live_events").select(
        "topic_partition", "topic_offset", "CustomerID", "currentTs")
    out = feature_asof_join(events, "currentTs",
                            training_flow(spark, tables_dir).changelog_with_source, inclusive,
                            arrivals=line_arrivals(spark, tables_dir), message_key=clean.MESSAGE_KEY)
    return out.drop("currentTs")


def score_events_from_tables(spark: SparkSession, tables_dir: str,
                             model_name: str = DEFAULT_MODEL, clock_ms: int = 1717977600000) -> DataFrame:
    """Prediction records for every live message; predictionTs is ``clock_ms``."""
    from tillflow.plans.serving import score_events
    return score_events(read_table(spark, tables_dir, "live_events"), _latest(spark, tables_dir),
                        load_named_model(spark, tables_dir, model_name), F.lit(clock_ms))


def score_events_replay_from_tables(spark: SparkSession, tables_dir: str,
                                    model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Point-in-time prediction records for every live message."""
    from tillflow.plans.serving import score_events_replay
    return score_events_replay(read_table(spark, tables_dir, "live_events"),
                               training_flow(spark, tables_dir).changelog_with_source,
                               load_named_model(spark, tables_dir, model_name),
                               arrivals=line_arrivals(spark, tables_dir))


def score_events_by_model_replay_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the served models disagree, per minute of production time."""
    from tillflow.plans.serving import model_disagreements
    names = read_table(spark, tables_dir, "segment_model").select("model_name").distinct().orderBy("model_name").collect()
    return model_disagreements(read_table(spark, tables_dir, "live_events"), training_flow(spark, tables_dir).changelog_with_source,
                               [load_named_model(spark, tables_dir, r["model_name"]) for r in names],
                               line_arrivals(spark, tables_dir))


def segment_score_from_tables(spark: SparkSession, tables_dir: str,
                              model_name: str = DEFAULT_MODEL) -> DataFrame:
    """Segment and distance of every customer in the online feature table."""
    from tillflow.operators.scoring import score
    scored = score(_latest(spark, tables_dir), load_named_model(spark, tables_dir, model_name))
    return scored.select("CustomerID", "segment", "distance")


def predict_payload_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model request body for each customer's current features."""
    from tillflow.operators.scoring import predict_payload
    return _latest(spark, tables_dir).select("CustomerID", predict_payload().alias("payload"))


def segment_counts_per_minute_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live events per predicted segment and minute of production time."""
    scored = score_events_from_tables(spark, tables_dir, DEFAULT_MODEL)
    minute = F.timestamp_millis(F.floor(F.col("currentTs") / 60000).cast("long") * 60000)
    return (scored.groupBy(minute.alias("window_start"),
                           F.col("prediction").cast("int").alias("segment"))
            .agg(F.count(F.lit(1)).alias("events")))


# ---------------------------------------------------------------- latency monitor

DEFAULT_LO_MS = 1717200000000
DEFAULT_HI_MS = 1717372800000


def _timed(spark: SparkSession, tables_dir: str) -> DataFrame:
    from tillflow.operators.latency import event_time
    msgs = read_table(spark, tables_dir, "scored_events")
    return event_time(msgs)


def _graced(spark: SparkSession, tables_dir: str, stream_keys: list[str] | None = None) -> DataFrame:
    from tillflow.operators.latency import grace_filter
    return grace_filter(_timed(spark, tables_dir), stream_keys=stream_keys,
                        messages=read_table(spark, tables_dir, "scored_events"))


def event_time_assign_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time of each prediction message, with the monitor's fallbacks."""
    return _timed(spark, tables_dir).select("topic_partition", "topic_offset", "event_ms")


def late_event_filter_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prediction message's window and whether the grace rule drops it."""
    graced = _graced(spark, tables_dir)
    return graced.select("topic_partition", "topic_offset",
                         F.timestamp_millis("window_start_ms").alias("window_start"), "dropped")


def latency_per_minute_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency count, sum and mean per one-minute event-time window."""
    from tillflow.operators.latency import kept_rows, latency_windows
    return latency_windows(kept_rows(_graced(spark, tables_dir)))


def latency_per_minute_by_model_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency per minute and model, each model's stream with its own stream time."""
    from tillflow.operators.latency import kept_rows, latency_windows
    graced = _graced(spark, tables_dir, ["model_name"])
    return latency_windows(kept_rows(graced), group_keys=["model_name"])


def latency_quantiles_per_minute_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 latency per minute."""
    from tillflow.operators.latency import kept_rows, latency_quantiles
    return latency_quantiles(kept_rows(_graced(spark, tables_dir)))


def metrics_range_query_from_tables(spark: SparkSession, tables_dir: str,
                                    lo_ms: int = DEFAULT_LO_MS, hi_ms: int = DEFAULT_HI_MS) -> DataFrame:
    """Stored latency windows starting within [lo_ms, hi_ms]."""
    from tillflow.operators.latency import range_query
    return range_query(latency_per_minute_from_tables(spark, tables_dir), lo_ms, hi_ms)


def metrics_to_json_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each latency window as the metrics endpoint's JSON object."""
    from tillflow.operators.latency import window_json
    w = latency_per_minute_from_tables(spark, tables_dir)
    return w.select("window_start", window_json(w).alias("json"))


def latency_report_from_tables(spark: SparkSession, tables_dir: str,
                               lo_ms: int = DEFAULT_LO_MS, hi_ms: int = DEFAULT_HI_MS) -> DataFrame:
    """The JSON array answer to a latency request for [lo_ms, hi_ms]."""
    from tillflow.operators.latency import report
    return report(latency_per_minute_from_tables(spark, tables_dir), lo_ms, hi_ms)


# ---------------------------------------------------------------- models and search

def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model input vectors of the online feature table, checkpointed to the shared
    checkpoint folder because the model rounds read them many times."""
    from tillflow.operators.scoring import points_of
    from tillflow.session import checkpoint_root
    from pyspark import StorageLevel
    checkpoint_root(spark)
    # The checkpoint cuts the lineage; the in-memory copy spares each round a file
    # read, and a lost block is read back from the checkpoint.
    return (points_of(_latest(spark, tables_dir)).checkpoint(eager=True)
            .persist(StorageLevel.MEMORY_AND_DISK))


def segment_lloyd_refine_from_tables(spark: SparkSession, tables_dir: str,
                                     model_name: str = DEFAULT_MODEL, rounds: int = 10) -> DataFrame:
    """A served model refined by ``rounds`` center-update rounds, with member counts."""
    from tillflow.operators.features import MODEL_INPUTS
    from tillflow.operators.scoring import members, refine
    pts = _points(spark, tables_dir)
    model = refine(pts, load_named_model(spark, tables_dir, model_name), rounds)
    return members(pts, model, MODEL_INPUTS)


def segment_model_fit_from_tables(spark: SparkSession, tables_dir: str,
                                  start_model: str = DEFAULT_MODEL,
                                  new_name: str = "segments_fit",
                                  output_path: str | None = None) -> DataFrame:
    """Fit an 11-segment model on current customer features and save it under
    ``new_name`` in the model table at ``output_path`` (a fresh folder below the
    checkpoint root when not given)."""
    from tillflow.operators.features import MODEL_INPUTS
    from tillflow.operators.scoring import fit, members, model_rows
    from tillflow.session import new_work_dir
    pts = _points(spark, tables_dir)
    model = fit(pts, load_named_model(spark, tables_dir, start_model), new_name)
    target = output_path or new_work_dir(spark, "segment_models")
    model_rows(model, spark).write.mode("append").parquet(target)
    return members(pts, model, MODEL_INPUTS)


def fuzzy_name_search_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature names matching each search request, best first, with the 'all' fallback."""
    from tillflow.operators.search import fuzzy_search
    return fuzzy_search(read_table(spark, tables_dir, "search_requests"),
                        read_table(spark, tables_dir, "feature_catalog"))


# ---------------------------------------------------------------- sinks, archives, generation

def topic_sink_from_tables(spark: SparkSession, tables_dir: str, topic: str = "customer_features",
                           schema_id: int = 1) -> DataFrame:
    """Feature changelog rows encoded as framed messages, published once each to the
    feature topic table (a fresh table below the checkpoint root) and read back."""
    from tillflow.session import new_work_dir
    from tillflow.sources.topic import encode_feature_messages, publish
    table = new_work_dir(spark, "feature_topic")
    publish(encode_feature_messages(training_flow(spark, tables_dir).changelog, topic, schema_id),
            table)
    return spark.read.parquet(table).select("topic", "key", "value")


def parquet_archive_from_tables(spark: SparkSession, tables_dir: str, source: str = "live_events",
                                target: str | None = None, max_records: int = 100_000) -> DataFrame:
    """Archive a topic table into per-partition Parquet folders and read it back."""
    from tillflow.session import new_work_dir
    from tillflow.sources.archive import archive_topic, read_topic_archive
    table = read_table(spark, tables_dir, source)
    out = target or new_work_dir(spark, "topic_archive")
    archive_topic(table, out, max_records)
    return read_topic_archive(spark, out, table.columns)


def parquet_time_partitioned_from_tables(spark: SparkSession, tables_dir: str,
                                         target: str | None = None, seconds: int = 10) -> DataFrame:
    """Archive the feature changelog by time bucket of InvoiceDate and read it back."""
    from tillflow.session import new_work_dir
    from tillflow.sources.archive import archive_by_time_bucket, read_time_bucket_archive
    out = target or new_work_dir(spark, "feature_archive")
    archive_by_time_bucket(training_flow(spark, tables_dir).changelog, out, seconds=seconds)
    return read_time_bucket_archive(spark, out).select(*features.FEATURE_COLUMNS, "bucket_start")


def synth_table_from_tables(spark: SparkSession, tables_dir: str, spec_name: str = "shop_line",
                            n: int | None = None, seed: int = 42) -> DataFrame:
    """Synthetic rows of a field specification; by default as many rows as the live
    feed table holds, so the load grows with the data."""
    from tillflow.sources.synth import load_spec, synth_table
    fields = load_spec(read_table(spark, tables_dir, "field_specs"), spec_name)
    rows = n if n is not None else read_table(spark, tables_dir, "live_events").count()
    return synth_table(spark, fields, rows, seed).drop("id")


def feature_job_from_tables(spark: SparkSession, tables_dir: str, run_training: bool = True,
                            run_live: bool = True) -> DataFrame:
    """The feature job over the tables, its two outputs read back and tagged by flow."""
    from tillflow.plans.feature_job import FeatureJobArgs, run_feature_job
    from tillflow.session import new_work_dir
    work = new_work_dir(spark, "feature_job")
    args = FeatureJobArgs(
        training_input=f"{tables_dir}/invoice_lines.parquet",
        live_input=f"{tables_dir}/live_events.parquet",
        categories=f"{tables_dir}/desc_categories.parquet",
        training_output=f"{work}/training", live_output=f"{work}/live",
        run_training=run_training, run_live=run_live)
    return run_feature_job(spark, args)


# ---------------------------------------------------------------- data quality

def training_quarantine_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training flow's quarantine: each message with present keys whose fields
    cannot be read (one row per failed check), and each net-positive ledger row
    whose first description has no category."""
    return training_flow(spark, tables_dir).quarantine


def quarantine_rate_per_file_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: distinct messages, messages failing at least one validation
    check, and their share, to spot bad exports."""
    msgs = clean.distinct_messages(read_table(spark, tables_dir, "invoice_lines")
                                   .select("topic_partition", "topic_offset", "src_file"))
    failed = (raw_line_quarantine_from_tables(spark, tables_dir)
              .select("topic_partition", "topic_offset").distinct()
              .withColumn("_failed", F.lit(1)))
    flagged = msgs.join(failed, ["topic_partition", "topic_offset"], "left")
    return (flagged.groupBy("src_file")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count("_failed").alias("quarantined"))
            .withColumn("share", F.col("quarantined") / F.col("lines")))


def feature_freshness_per_minute_from_tables(spark: SparkSession, tables_dir: str,
                                             stale_after_ms: int = 86_400_000) -> DataFrame:
    """Per minute of production time of the live events: how many events there
    were, how many had a customer feature row available at that time, and how
    many of those rows were older than ``stale_after_ms``; a serving health view."""
    from tillflow.operators.asof import feature_asof_join
    events = read_table(spark, tables_dir, "live_events").select(
        "topic_partition", "topic_offset", "CustomerID", "currentTs")
    rows = feature_asof_join(events, "currentTs", training_flow(spark, tables_dir).changelog_with_source,
                             arrivals=line_arrivals(spark, tables_dir), message_key=clean.MESSAGE_KEY)
    has = F.col("available_at").isNotNull()
    stale = has & (F.unix_millis("available_at") < F.col("currentTs") - F.lit(stale_after_ms))
    minute = F.timestamp_millis(F.floor(F.col("currentTs") / 60000).cast("long") * 60000)
    agg = (rows.groupBy(minute.alias("window_start"))
           .agg(F.count(F.lit(1)).alias("events"),
                F.count(F.when(has, 1)).alias("with_features"),
                F.count(F.when(stale, 1)).alias("stale")))
    return agg.withColumn("fresh_share",
                          (F.col("with_features") - F.col("stale")) / F.col("events"))
