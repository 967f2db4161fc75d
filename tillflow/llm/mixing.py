"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the expected number of its copies in the mix.  Of all rates
that give every source its target number of words, those closest to 1 in relative entropy
are exponentials of the document's size, tilted by one multiplier for each source.
Newton's method finds the multipliers; the rates are then rounded into whole copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillflow.llm.spread import join_spread
from tillflow.session import new_work_dir

# Documents set aside for each source, size class and direction to close what rounding leaves.
_LANES = 8


def word_count(text: Column) -> Column:
    """Number of runs without space, tab or line end; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weighted_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to the one row per source of ``sizes (source, source_size)``.

    Sources in order, null last, take the weights in turn and share ``share`` times all
    words by weight.  No target exceeds ``most`` times its source; the excess goes to the
    others by weight.  Only the one row per source is ordered here, never documents.
    """
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights)))
    # Sources reach their limit in the order of size to weight.  The level is what a
    # weight of 1 gets once those before are at their limit.
    limit = F.lit(float(most)) * F.col("source_size")
    order = W.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
    whole = W.partitionBy()
    level = (F.lit(float(share)) * F.sum("source_size").over(whole) - before) / left
    rows = rows.withColumn("level", level).withColumn("rank", F.row_number().over(order))
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= limit, F.struct("rank", "level"))).over(whole)
    target = F.least(limit, F.coalesce(open_level["level"] * F.col("weight"), limit))
    return rows.select("source", "source_size", target.alias("target"))


def _rate(multiplier: Column, most: float) -> Column:
    """Copies expected of a document; ``size`` is measured by the mean of its source."""
    tilted = F.exp(F.least(multiplier * F.col("size") / F.col("mean"), F.lit(50.0)))
    return F.when(F.col("full") & (F.col("size") > 0), F.lit(float(most))).otherwise(F.least(tilted, F.lit(float(most))))


def balance(histogram: DataFrame, targets: DataFrame, most: float, work: str,
            rounds: int = 60, close: float = 1e-6) -> DataFrame:
    """Solve the dual: rows ``(key, target, mean, full, multiplier)``, one per source.

    ``histogram (key, size, n)`` counts a source's documents by size; documents of equal
    size have equal rates, so it loses nothing.  Each round sums the words that the present
    rates take, and their derivative, over all sources at once, and takes a Newton step on
    the logarithm of the words.  A step that leaves the interval known to hold the solution
    is replaced by its middle.  Ends when each source is within ``close`` of its target;
    raises if ``rounds`` do not suffice.
    """
    spark = histogram.sparkSession
    totals = histogram.groupBy("key").agg(F.sum(F.col("size") * F.col("n")).alias("words"),
                                          F.sum("n").alias("documents"), F.min("size").alias("least"))
    start = totals.join(targets.select("key", "target"), "key").select(
        "key", "target", (F.col("words") / F.col("documents")).alias("mean"),
        (F.col("target") >= most * F.col("words") * (1 - 1e-9)).alias("full"),
        F.lit(0.0).alias("multiplier"),
        F.when(F.col("target") < F.col("words"), -700.0).otherwise(0.0).alias("low"),
        F.when(F.col("target") < F.col("words"), 0.0)
        .otherwise(F.log(F.lit(float(most))) * F.col("words") / F.col("documents") / F.col("least")).alias("high"),
        F.lit(None).cast("double").alias("gap"))
    start.write.parquet(f"{work}/balance/0")
    for turn in range(rounds):
        state = spark.read.parquet(f"{work}/balance/{turn}")
        rate = _rate(F.col("multiplier"), most)
        taken = F.col("n") * F.col("size") * rate
        slope = F.when(rate < most, taken * F.col("size") / F.col("mean")).otherwise(0.0)
        sums = histogram.join(state.select("key", "multiplier", "mean", "full"), "key") \
            .groupBy("key").agg(F.sum(taken).alias("taken"), F.sum(slope).alias("slope"))
        gap = F.log(F.col("taken") / F.col("target"))
        low = F.when(gap < 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("multiplier")).otherwise(F.col("high"))
        step = F.col("multiplier") - gap * F.col("taken") / F.nullif(F.col("slope"), F.lit(0.0))
        inside = (step > F.col("new_low")) & (step < F.col("new_high"))
        state.join(sums, "key").withColumns({"new_low": low, "new_high": high, "new_gap": F.abs(gap)}).select(
            "key", "target", "mean", "full",
            F.when(F.col("full") | (F.col("new_gap") < close), F.col("multiplier")).when(inside, step)
            .otherwise((F.col("new_low") + F.col("new_high")) / 2).alias("multiplier"),
            F.col("new_low").alias("low"), F.col("new_high").alias("high"),
            F.when(F.col("full"), 0.0).otherwise(F.col("new_gap")).alias("gap")) \
            .write.parquet(f"{work}/balance/{turn + 1}")
        found = spark.read.parquet(f"{work}/balance/{turn + 1}")
        if found.filter(F.col("gap") >= close).isEmpty():
            return found.select("key", "target", "mean", "full", "multiplier")
    raise RuntimeError(f"the mix is not balanced after {rounds} rounds")


def _closing_copies(rounded: DataFrame, most: int) -> DataFrame:
    """Rows ``(row, change)``: documents to take once more or once less, so that each
    source comes nearer to its target than rounding alone brings it.

    For each source and doubling of size a few documents are set aside, whatever the
    source's size; from the largest down, each is used that still fits the gap.
    """
    lane = F.pmod(F.xxhash64("row"), F.lit(_LANES))
    gaps = rounded.groupBy("key").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    aside = rounded.filter("size > 0").groupBy("key", F.floor(F.log2("size")).alias("class"), lane.alias("lane")).agg(
        F.min(F.when(F.col("copies") < most, F.struct("size", "row"))).alias("more"),
        F.min(F.when(F.col("copies") > 0, F.struct("size", "row"))).alias("less"))
    aside = aside.join(gaps, "key").withColumn("pick", F.when(F.col("gap") > 0, F.col("more")).otherwise(F.col("less")))
    listed = aside.filter("pick is not null").groupBy("key", "gap").agg(
        F.sort_array(F.collect_list("pick"), asc=False).alias("picks"))
    used = F.aggregate(
        "picks", F.struct(F.abs("gap").alias("left"), F.array().cast("array<long>").alias("rows")),
        lambda acc, x: F.when(x["size"] <= acc["left"], F.struct(
            (acc["left"] - x["size"]).alias("left"), F.concat(acc["rows"], F.array(x["row"])).alias("rows"))).otherwise(acc))
    return listed.select(F.explode(used["rows"]).alias("row"), F.signum("gap").cast("int").alias("change"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Decide how many copies of each document a mix takes, from 0 to ``most``.

    Returns one row per input row: ``(id_col, size, source_size, target, rate, copies,
    taken)``.  See ``weighted_targets`` for the targets.
    A null source is a source.  A document without words, or with a null text, has size 0
    and one copy.  Reruns over the same rows agree: rounding follows a hash of the id.
    When a source gives fewer words than it has, its long documents are taken less often.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "mixing")
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = F.col(source_col)
    docs.select(F.col(id_col).alias("id"), source.cast("string").alias("source"), word_count(F.col(text_col)).alias("size")) \
        .withColumn("row", F.monotonically_increasing_id()) \
        .withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))) \
        .withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks))).write.parquet(f"{work}/sizes")
    rows = spark.read.parquet(f"{work}/sizes")
    histogram = rows.groupBy("key", "source", "size").agg(F.count(F.lit(1)).alias("n"))
    histogram.write.parquet(f"{work}/histogram")
    histogram = spark.read.parquet(f"{work}/histogram")

    sizes = histogram.groupBy("key", "source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = weighted_targets(sizes, weights, share, most).withColumn(
        "key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    targets.write.parquet(f"{work}/targets")
    targets = spark.read.parquet(f"{work}/targets")
    found = balance(histogram.filter("size > 0").drop("source"), targets, most, work)

    told = targets.join(found.drop("target"), "key", "left")
    rated = join_spread(rows, told, "key").withColumn(
        "rate", F.when(F.col("size") > 0, _rate(F.col("multiplier"), most)).otherwise(1.0))
    chance = F.pmod(F.xxhash64("id", F.lit("copies")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rated.withColumn("copies", F.floor(F.col("rate") + chance).cast("int")).write.parquet(f"{work}/rounded")
    rounded = spark.read.parquet(f"{work}/rounded")
    changed = rounded.join(_closing_copies(rounded, most), "row", "left") \
        .withColumn("copies", F.col("copies") + F.coalesce("change", F.lit(0)))
    return changed.select(F.col("id").alias(id_col), "size", "source_size", "target", "rate", "copies",
                          (F.col("copies") * F.col("size")).alias("taken"))
