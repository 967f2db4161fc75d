"""Skew-safe running aggregates: ``agg(...) OVER (PARTITION BY k ORDER BY o ROWS UNBOUNDED
PRECEDING TO CURRENT ROW)`` without sending a hot key to a single task.

A plain window sends every row of a key to one task.  When one customer, one
topic partition or the whole stream (a global running maximum) holds a large
share of the rows, that task sorts that share alone.  Here a key whose row count
exceeds ``rows_per_chunk`` is cut into consecutive chunks of its order, at
approximate quantiles of the position so that chunks hold about equally many rows
also when rows come in bursts.  Each chunk is its own window partition and starts
from a *carry*: the aggregate of all earlier chunks of the same key.  Every supported aggregate is associative, so
``carry (+) running-within-chunk`` equals the running aggregate over the key.

The carry table has one row per (key, chunk) of the hot keys only, so its size
is known before it is joined; it is broadcast when that size is below a limit
and shuffled otherwise.  Keys below the threshold keep chunk 0 and need no carry.

The same holds over time: :func:`totals` keeps the aggregates of all rows so far, one row for
each key, and :func:`running` continues from them when later rows come.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType, StructField, StructType

from tillflow.session import new_work_dir

CHUNK = "_chunk"
HOT = "_hot"

# Carry tables up to this many rows are broadcast; beyond it they are shuffled.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Rows that a task of the feature flows gets on average, at most.  It sorts them several times over.
ROWS_PER_TASK = 100_000


@dataclass(frozen=True)
class Chunking:
    """How a frame was cut: the key the chunks belong to and their number."""

    keys: tuple[str, ...]
    hot_keys: int = 0
    hot_chunks: int = 0
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS

    @property
    def active(self) -> bool:
        return self.hot_keys > 0


def assign_chunks(df: DataFrame, keys: list[str], position: Column,
                  rows_per_chunk: int = 2_000_000, max_hot_keys: int = 10_000,
                  broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                  placed: DataFrame | None = None) -> tuple[DataFrame, Chunking]:
    """Add ``_chunk`` and ``_hot`` columns cutting hot keys by ``position``.

    ``position`` is a long that never decreases along the running order within a
    key (epoch microseconds of the arrival time, an offset, ...).  Keys must be
    non-null to be cut (a null key always stays in chunk 0).  The hottest
    ``max_hot_keys`` keys with more than ``rows_per_chunk`` rows are cut; any
    other key then has at most total_rows / max_hot_keys rows.  Only the hot keys and
    their cuts, one for each ``rows_per_chunk`` rows, are collected to the driver.  Rows
    of equal position stay together.  ``placed`` (the keys and ``_pos``) may stand in for ``df``
    when rows are counted, where ``df`` is costly and a frame of about the same rows is not.
    """
    if placed is None:
        placed = df.select(*[F.col(k) for k in keys], position.alias("_pos"))
    counts = placed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > rows_per_chunk)
    hot_rows = counts.dropna(subset=keys).orderBy(F.col("_n").desc()).limit(max_hot_keys).collect()
    if not hot_rows:
        out = df.withColumn(CHUNK, F.lit(0).cast("long")).withColumn(HOT, F.lit(False))
        return out, Chunking(tuple(keys), 0, 0, broadcast_rows)

    parts = [math.ceil(r["_n"] / rows_per_chunk) for r in hot_rows]
    schema = StructType([*counts.schema.fields, StructField("_parts", IntegerType())])
    hot = df.sparkSession.createDataFrame([(*r, n) for r, n in zip(hot_rows, parts)], schema).drop("_n")
    # Quantiles finer than the chunks serve keys of different sizes alike.
    fine = 4 * max(parts)
    cuts = (placed.join(F.broadcast(hot), keys).groupBy(*keys, "_parts")
            .agg(F.percentile_approx("_pos", [i / fine for i in range(1, fine)], max(10_000, 10 * fine)).alias("_q"))
            .select(*keys, F.transform(F.sequence(F.lit(1), F.col("_parts") - 1), lambda i: F.get(
                "_q", F.floor(i * fine / F.col("_parts")).cast("int") - 1)).alias("_cuts")))
    # Collected once, so that every use of the frame cuts at the same positions.
    known = df.sparkSession.createDataFrame(cuts.collect(), cuts.schema)
    renamed = known.select(*[F.col(k).alias(f"_hk_{i}") for i, k in enumerate(keys)], "_cuts")
    cond = F.lit(True)
    for i, k in enumerate(keys):
        cond = cond & (df[k] == F.col(f"_hk_{i}"))
    out = (df.join(F.broadcast(renamed), cond, "left")
           .withColumn(HOT, F.col("_cuts").isNotNull()).withColumn(CHUNK, F.lit(0).cast("long")))
    # The chunk is the number of cuts before the position, found by halving steps.
    for power in reversed(range(max(parts).bit_length())):
        cut = F.get("_cuts", F.col(CHUNK).cast("int") + (2 ** power - 1))
        out = out.withColumn(CHUNK, F.col(CHUNK) + F.when(cut < position, F.lit(2 ** power)).otherwise(F.lit(0)))
    out = out.drop(*[f"_hk_{i}" for i in range(len(keys))], "_cuts")
    return out, Chunking(tuple(keys), len(hot_rows), sum(parts), broadcast_rows)


def cluster_keys(keys: list[str], chunking: Chunking) -> list[str]:
    """Keys to partition by: the chunk joins them only when some key was cut.

    Without hot keys the chunk is the constant 0, which Catalyst folds away; leaving
    it out keeps one hash partitioning that every later window can reuse."""
    return [*keys, CHUNK] if chunking.active else list(keys)


def window_keys(keys: list[str], chunking: Chunking) -> list[str]:
    """Keys of a window over cut keys.  Whether a key is hot depends on the key alone, but as one of
    the window's keys it lets Spark leave out all other keys before the shuffle where only hot
    rows are wanted, as for a carry."""
    return [*keys, CHUNK, HOT] if chunking.active else list(keys)


def spread_chunks(df: DataFrame, keys: list[str], chunking: Chunking) -> DataFrame:
    """Partition by ``keys`` (see :func:`cluster_keys`), into at least twice as many tasks as there are
    chunks: a task then sorts a few chunks, however many there are.  The number is given, since
    adaptive execution would otherwise join tasks until there is one for each core."""
    if not chunking.active:
        return df.repartition(*keys)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, 2 * chunking.hot_chunks), *keys)


def spread_rows(df: DataFrame, keys: list[str], rows: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Partition by ``keys``, into more tasks than usual if ``rows`` rows need them, so that a task
    takes no more memory when there is more data."""
    tasks = math.ceil(rows / rows_per_task)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(*keys) if tasks <= usual else df.repartition(tasks, *keys)


def no_chunks(df: DataFrame, keys: list[str]) -> tuple[DataFrame, Chunking]:
    """Mark every row as chunk 0 (for inputs known to be small or key-balanced)."""
    out = df.withColumn(CHUNK, F.lit(0).cast("long")).withColumn(HOT, F.lit(False))
    return out, Chunking(tuple(keys))


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` is sum, count, min, max, xor, first or last.

    ``last`` is the latest non-null value; ``first`` the value on the first row.
    """

    name: str
    kind: str
    expr: Column


def _window_value(a: Running, w) -> Column:
    """The aggregate over the rows of a window up to the current one."""
    if a.kind == "last":
        return F.last(a.expr, ignorenulls=True).over(w)
    plain = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max, "xor": F.bit_xor, "first": F.first}
    return plain[a.kind](a.expr).over(w)


def _whole_value(a: Running, order_key: Column) -> Column:
    """The aggregate over all rows of a group."""
    if a.kind == "first":
        return F.min_by(a.expr, order_key)
    if a.kind == "last":
        return F.max_by(a.expr, F.when(a.expr.isNotNull(), order_key))
    plain = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max, "xor": F.bit_xor}
    return plain[a.kind](a.expr)


def _both(kind: str, earlier: Column, later: Column, any_earlier: Column, typ: DataType) -> Column:
    """One aggregate, of type ``typ``, from those of earlier and of later rows."""
    if kind == "count":
        return F.coalesce(earlier, F.lit(0)) + F.coalesce(later, F.lit(0))
    if kind == "min":
        return F.least(earlier, later)
    if kind == "max":
        return F.greatest(earlier, later)
    if kind == "first":
        return F.when(any_earlier, earlier).otherwise(later)
    if kind == "last":
        return F.coalesce(later, earlier)
    if isinstance(typ, DecimalType):
        # With room for a carried digit, the sum keeps all decimal places.
        part = DecimalType(min(typ.precision, 37), typ.scale)
        earlier, later = earlier.cast(part), later.cast(part)
    joined = earlier.bitwiseXOR(later) if kind == "xor" else (earlier + later).cast(typ)
    return F.when(earlier.isNull(), later).when(later.isNull(), earlier).otherwise(joined).cast(typ)


def _order_key(order: list[Column]) -> Column:
    return F.struct(*order) if len(order) > 1 else order[0]


def running(df: DataFrame, partition: list[str], order: list[Column], aggs: list[Running],
            chunking: Chunking, before: DataFrame | None = None) -> DataFrame:
    """Add each running aggregate over ``partition`` in ``order`` (frame: all earlier
    rows and the current row).  ``partition`` must contain the chunked keys, and
    when keys are cut, all of ``partition`` must be non-null (use a stand-in value
    for a nullable key).  The carry is computed from ``df`` itself, so when ``df``
    is already hash-partitioned by the chunked keys both branches share one
    exchange.  ``before`` has the :func:`totals` of rows that came before ``df``."""
    if chunking.active and not set(chunking.keys) <= set(partition):
        raise ValueError("window partition must include the chunked keys")
    w = (Window.partitionBy(*window_keys(partition, chunking)).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    with_run = df.select("*", *[_window_value(a, w).alias(f"_run_{a.name}") for a in aggs])
    names = {a.name for a in aggs}
    keep = [c for c in df.columns if c not in names]
    if not chunking.active:
        out = with_run.select(*keep, *[F.col(f"_run_{a.name}").alias(a.name) for a in aggs])
        return out if before is None else _continued(out, partition, aggs, before, chunking)

    carry = (df.filter(F.col(HOT)).groupBy(*partition, CHUNK)
             .agg(*[_whole_value(a, _order_key(order)).alias(f"_c_{a.name}") for a in aggs],
                  F.count(F.lit(1)).alias("_c_rows")))
    pw = (Window.partitionBy(*partition).orderBy(CHUNK)
          .rowsBetween(Window.unboundedPreceding, -1))
    # The aggregate of aggregates: counts add up, the others are of their own kind.
    over_chunks = [Running(a.name, "sum" if a.kind == "count" else a.kind, F.col(f"_c_{a.name}")) for a in aggs]
    prefix = (carry.select(*[F.col(p).alias(f"_pk_{i}") for i, p in enumerate(partition)],
                           F.col(CHUNK).alias("_pk_chunk"), F.sum("_c_rows").over(pw).alias("_p_rows"),
                           *[_window_value(a, pw).alias(f"_p_{a.name}") for a in over_chunks])
              .filter(F.col("_p_rows").isNotNull()))
    joined = with_run.join(_sized(prefix, partition, chunking), _carry_condition(with_run, partition),
                           "left")
    types = {f.name: f.dataType for f in with_run.schema.fields}
    out = joined.select(*keep, *[_both(a.kind, F.col(f"_p_{a.name}"), F.col(f"_run_{a.name}"), F.coalesce(
        F.col("_p_rows") > 0, F.lit(False)), types[f"_run_{a.name}"]).alias(a.name) for a in aggs])
    return out if before is None else _continued(out, partition, aggs, before, chunking)


def _earlier(df: DataFrame, partition: list[str], before: DataFrame, chunking: Chunking) -> DataFrame:
    """Left join of ``df`` with the totals of its keys, their columns named ``_b_...``.

    Each chunk of a hot key gets its own copy of the key's totals, so the rows stay where
    they are."""
    named = before.select(*[F.col(p).alias(f"_bk_{i}") for i, p in enumerate(partition)], F.lit(True).alias("_b_any"),
                          *[F.col(c).alias(f"_b_{c}") for c in before.columns if c not in partition])
    same = [df[p] == F.col(f"_bk_{i}") for i, p in enumerate(partition)]
    if chunking.active:
        chunks = df.select(*partition, F.col(CHUNK).alias("_bk_chunk")).distinct()
        named = chunks.join(named, [chunks[p] == named[f"_bk_{i}"] for i, p in enumerate(partition)]).drop(*partition)
        same.append(df[CHUNK] == F.col("_bk_chunk"))
    return df.join(named, same, "left")


def _continued(out: DataFrame, partition: list[str], aggs: list[Running], before: DataFrame,
               chunking: Chunking) -> DataFrame:
    names = {a.name for a in aggs}
    types = {f.name: f.dataType for f in out.schema.fields}
    joined = _earlier(out, partition, before, chunking)

    def whole(a: Running) -> Column:
        return _both(a.kind, F.col(f"_b_{a.name}"), F.col(a.name), F.coalesce("_b_any", F.lit(False)), types[a.name])
    return joined.select(*[c for c in out.columns if c not in names], *[whole(a).alias(a.name) for a in aggs])


def totals(df: DataFrame, partition: list[str], order: list[Column], aggs: list[Running],
           before: DataFrame | None = None) -> DataFrame:
    """The aggregates over all rows of each key of ``df`` and over those in ``before``: what
    later rows continue from.  One row for each key of ``df``, which a plain aggregation
    finds, so a hot key needs no cutting."""
    out = df.groupBy(*partition).agg(*[_whole_value(a, _order_key(order)).alias(a.name) for a in aggs])
    return out if before is None else _continued(out, partition, aggs, before, Chunking(tuple(partition)))


def _carry_condition(df: DataFrame, partition: list[str]) -> Column:
    """Plain equality on the window keys and the chunk, so the join can reuse the
    frame's hash partitioning instead of shuffling it again."""
    cond = df[CHUNK] == F.col("_pk_chunk")
    for i, p in enumerate(partition):
        cond = cond & (df[p] == F.col(f"_pk_{i}"))
    return cond


def _sized(prefix: DataFrame, partition: list[str], chunking: Chunking) -> DataFrame:
    """Broadcast a carry table whose size is known to be small: one row per hot
    chunk when the window key is the chunked key.  Others are written to the shared checkpoint
    folder and counted there, so what they are made of is computed once."""
    if set(partition) == set(chunking.keys):
        small = chunking.hot_chunks <= chunking.broadcast_rows
    else:
        spark, folder = prefix.sparkSession, new_work_dir(prefix.sparkSession, "carries")
        prefix.write.parquet(folder)
        prefix = spark.read.schema(prefix.schema).parquet(folder)
        small = prefix.count() <= chunking.broadcast_rows
    return F.broadcast(prefix) if small else prefix


def previous_value(df: DataFrame, partition: list[str], order: list[Column], value: Column,
                   name: str, chunking: Chunking, before: DataFrame | None = None) -> DataFrame:
    """``lag(value, 1)`` over ``partition`` in ``order`` (null on a key's first row),
    also across chunks: a chunk's first row takes the last value of earlier chunks.

    ``before`` has the last value of rows that came before ``df``, in a column ``name``; then
    no value may be null."""
    if before is not None:
        inside = previous_value(df, partition, order, value, name, chunking)
        joined = _earlier(inside, partition, before, chunking)
        return joined.select(*df.columns, F.coalesce(name, f"_b_{name}").alias(name))
    w = Window.partitionBy(*window_keys(partition, chunking)).orderBy(*order)
    lagged = df.withColumn("_lag_in_chunk", F.lag(value, 1).over(w)) \
               .withColumn("_lag_first", F.row_number().over(w) == 1)
    if not chunking.active:
        return lagged.withColumn(name, F.col("_lag_in_chunk")).drop("_lag_in_chunk", "_lag_first")
    order_key = F.struct(*order) if len(order) > 1 else order[0]
    carry = (df.filter(F.col(HOT)).groupBy(*partition, CHUNK)
             .agg(F.max_by(value, order_key).alias("_c_last")))
    pw = Window.partitionBy(*partition).orderBy(CHUNK)
    prefix = carry.select(*[F.col(p).alias(f"_pk_{i}") for i, p in enumerate(partition)],
                          F.col(CHUNK).alias("_pk_chunk"),
                          F.lag("_c_last", 1).over(pw).alias("_p_last"),
                          (F.row_number().over(pw) > 1).alias("_p_has"))
    prefix = prefix.filter(F.col("_p_has"))
    joined = lagged.join(_sized(prefix, partition, chunking), _carry_condition(lagged, partition),
                         "left")
    value_col = F.when(F.col("_lag_first"), F.col("_p_last")).otherwise(F.col("_lag_in_chunk"))
    keep = [c for c in joined.columns if not c.startswith(("_pk_", "_p_", "_lag_"))]
    return joined.select(*keep, value_col.alias(name))
