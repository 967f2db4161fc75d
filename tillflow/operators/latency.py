"""Prediction latency monitoring: event time, the grace rule, per-minute windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.times import floor_millis, iso_instant
from tillflow.operators.scan import CHUNK, Running, assign_chunks, cluster_keys, running, spread_chunks, window_keys

WINDOW_MS = 60_000
GRACE_MS = 300_000
ARRIVAL_COLS = ["msg_ts", "topic_partition", "topic_offset"]
# Messages that are sorted together.  A task may get a few chunks, so they are small.
CHUNK_ROWS = 250_000


def event_time(messages: DataFrame, rows_per_chunk: int = CHUNK_ROWS) -> DataFrame:
    """One row per distinct message, with ``event_ms``: currentTs when it is a valid (>= 0) epoch-ms value; the
    message time when it is missing; for a negative value, the largest event time
    of earlier messages (by offset) in the same topic partition, or the message
    time when there is none.

    The per-partition running maximum is a chunked scan over the offsets, so a
    topic with few partitions does not put each partition in one task.
    """
    msg_ms = F.unix_millis("msg_ts")
    ts = F.col("currentTs")
    firsts = messages.groupBy("topic_partition").agg(F.min("topic_offset").alias("_first_off"))
    with_first = messages.join(F.broadcast(firsts), "topic_partition")
    base = (F.when(ts >= 0, ts)
            .when(ts.isNull(), msg_ms)
            .when(F.col("topic_offset") == F.col("_first_off"), msg_ms))
    staged = with_first.withColumn("_base", base).drop("_first_off")
    chunked, chunking = assign_chunks(staged, ["topic_partition"], F.col("topic_offset"),
                                      rows_per_chunk=rows_per_chunk)
    keys = cluster_keys(["topic_partition"], chunking)
    clustered = spread_chunks(chunked, keys, chunking)
    # Redelivered copies share partition, offset and chunk, so the order that the running maximum
    # needs puts them next to each other.
    w = Window.partitionBy(*window_keys(["topic_partition"], chunking)).orderBy("topic_offset")
    offset = F.struct("topic_offset")
    unique = clustered.withColumn("_is_copy", F.lag(offset).over(w).eqNullSafe(offset)).filter("NOT _is_copy").drop("_is_copy")
    scanned = running(unique, ["topic_partition"], [F.col("topic_offset")],
                      [Running("_prev_max", "max", F.col("_base"))], chunking)
    return (scanned.withColumn("event_ms", F.coalesce(F.col("_base"), F.col("_prev_max")))
            .drop("_base", "_prev_max", CHUNK, "_hot"))


def grace_filter(timed: DataFrame, window_ms: int = WINDOW_MS, grace_ms: int = GRACE_MS,
                 stream_keys: list[str] | None = None, rows_per_chunk: int = CHUNK_ROWS,
                 messages: DataFrame | None = None) -> DataFrame:
    """Exact replay of the grace rule: in arrival order, stream time is the largest
    event time seen so far (per ``stream_keys`` when given, else over the whole
    stream) and a row is ``dropped`` when its window ends at or before stream time
    minus grace.  Adds ``window_start_ms``, ``stream_ms`` and ``dropped``.

    The running maximum over the whole stream is a chunked scan over arrival time,
    so it runs in parallel chunks instead of one task.  ``messages``, from which ``timed`` was
    made, may be given to find the chunks without computing the event times for that."""
    keys = stream_keys or ["_stream"]
    # Always 0, but not a literal: Spark would leave that out of the windows' keys and shuffle anew.
    zero = F.coalesce(F.col("topic_partition") * 0, F.lit(0))
    in_stream = lambda rows: rows if stream_keys else rows.withColumn("_stream", zero)
    df, arrival = in_stream(timed), F.unix_micros("msg_ts")
    placed = None if messages is None else in_stream(messages).select(*keys, arrival.alias("_pos"))
    chunked, chunking = assign_chunks(df, keys, arrival, rows_per_chunk=rows_per_chunk, placed=placed)
    clustered = spread_chunks(chunked, cluster_keys(keys, chunking), chunking)
    order = [F.col(c) for c in ARRIVAL_COLS]
    scanned = running(clustered, keys, order,
                      [Running("stream_ms", "max", F.col("event_ms"))], chunking)
    start = floor_millis(F.col("event_ms"), window_ms)
    out = (scanned.withColumn("window_start_ms", start)
           .withColumn("dropped", start + F.lit(window_ms) <= F.col("stream_ms") - F.lit(grace_ms))
           .drop(CHUNK, "_hot"))
    return out if stream_keys else out.drop("_stream")


def latency_windows(kept: DataFrame, window_ms: int = WINDOW_MS,
                    group_keys: list[str] | None = None) -> DataFrame:
    """Count, sum and mean of predictionTs - currentTs per tumbling window of event
    time (rows must carry ``window_start_ms``); partial aggregation before the shuffle."""
    keys = group_keys or []
    latency = (F.col("predictionTs") - F.col("currentTs")).cast("long")
    agg = (kept.groupBy(*keys, "window_start_ms")
           .agg(F.count(F.lit(1)).alias("count"), F.sum(latency).alias("sum")))
    return agg.select(*keys,
                      F.timestamp_millis("window_start_ms").alias("window_start"),
                      F.timestamp_millis(F.col("window_start_ms") + F.lit(window_ms)).alias("window_end"),
                      "count", "sum", (F.col("sum") / F.col("count")).alias("avgTime"))


def kept_rows(graced: DataFrame) -> DataFrame:
    """Rows that count in the windows: not late, and with a readable currentTs."""
    return graced.filter(~F.col("dropped") & F.col("currentTs").isNotNull())


def quarantined_rows(messages: DataFrame) -> DataFrame:
    """Prediction messages without currentTs: no latency can be computed."""
    return (messages.filter(F.col("currentTs").isNull())
            .select("topic_partition", "topic_offset", F.lit("no_current_ts").alias("reason")))


def latency_quantiles(kept: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate p50, p95 and p99 latency per window."""
    latency = (F.col("predictionTs") - F.col("currentTs")).cast("long")
    agg = (kept.groupBy("window_start_ms")
           .agg(F.count(F.lit(1)).alias("count"),
                F.percentile_approx(latency, [0.5, 0.95, 0.99], accuracy).alias("_q")))
    return agg.select(F.timestamp_millis("window_start_ms").alias("window_start"), "count",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                      F.col("_q")[2].alias("p99"))


def range_query(windows: DataFrame, lo_ms: int, hi_ms: int) -> DataFrame:
    """Stored windows whose start (epoch ms) lies in [lo_ms, hi_ms], by start."""
    start = F.unix_millis("window_start")
    return windows.filter((start >= lo_ms) & (start <= hi_ms)).orderBy("window_start")


def window_json(windows: DataFrame) -> Column:
    """The metrics endpoint's object for one window."""
    return F.to_json(F.struct(iso_instant(F.col("window_start")).alias("timestamp"),
                              F.col("count"), F.col("sum"), F.col("avgTime")))


def report(windows: DataFrame, lo_ms: int, hi_ms: int) -> DataFrame:
    """One row (lo, hi, report): the JSON array of the windows in [lo, hi] by start.

    The array holds at most (hi - lo) / window + 1 elements, the size the endpoint
    returns, so gathering it in one aggregate is bounded by the request."""
    sel = range_query(windows, lo_ms, hi_ms)
    items = sel.select(F.struct(F.col("window_start"), window_json(sel).alias("j")).alias("w"))
    agg = items.agg(F.array_sort(F.collect_list("w")).alias("ws"))
    return agg.select(F.lit(lo_ms).cast("long").alias("lo"), F.lit(hi_ms).cast("long").alias("hi"),
                      F.concat(F.lit("["), F.array_join(F.transform("ws", lambda w: w["j"]), ","),
                               F.lit("]")).alias("report"))
