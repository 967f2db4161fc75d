"""The chunked running scan equals a plain window, whatever the chunk size."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillflow.operators.scan import (Running, assign_chunks, cluster_keys, no_chunks, previous_value, running,
                                     spread_chunks, totals)

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 3), st.one_of(st.none(), st.integers(-50, 50))),
    min_size=1, max_size=60)


def _frame(spark, rows):
    data = [(k, sub, i, v) for i, (k, sub, v) in enumerate(rows)]
    return spark.createDataFrame(data, "k string, sub int, pos long, v long")


def _aggs():
    v = F.col("v")
    return [Running("s", "sum", v), Running("n", "count", v), Running("lo", "min", v),
            Running("hi", "max", v), Running("f", "first", v), Running("l", "last", v), Running("x", "xor", v)]


def _expected(df):
    w = Window.partitionBy("k").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    return df.select("pos", F.sum("v").over(w).alias("s"), F.count("v").over(w).alias("n"),
                     F.min("v").over(w).alias("lo"), F.max("v").over(w).alias("hi"),
                     F.first("v").over(w).alias("f"), F.last("v", True).over(w).alias("l"),
                     F.bit_xor("v").over(w).alias("x"))


@settings(max_examples=12, deadline=None)
@given(rows=rows_strategy, chunk=st.integers(1, 8))
def test_running_matches_window(spark, rows, chunk):
    df = _frame(spark, rows)
    chunked, info = assign_chunks(df, ["k"], F.col("pos"), rows_per_chunk=chunk)
    got = running(chunked.repartition("k", "_chunk"), ["k"], [F.col("pos")], _aggs(), info)
    got = sorted(tuple(r) for r in got.select("pos", "s", "n", "lo", "hi", "f", "l", "x").collect())
    want = sorted(tuple(r) for r in _expected(df).collect())
    assert got == want


@settings(max_examples=10, deadline=None)
@given(rows=rows_strategy, chunk=st.integers(1, 8))
def test_previous_value_matches_lag(spark, rows, chunk):
    df = _frame(spark, rows)
    chunked, info = assign_chunks(df, ["k"], F.col("pos"), rows_per_chunk=chunk)
    got = previous_value(chunked, ["k", "sub"], [F.col("pos")], F.col("v"), "prev", info)
    w = Window.partitionBy("k", "sub").orderBy("pos")
    want = df.select("pos", F.lag("v").over(w).alias("prev"))
    assert sorted(tuple(r) for r in got.select("pos", "prev").collect()) == \
        sorted(tuple(r) for r in want.collect())


def test_hot_key_is_split_and_bounded(spark):
    rnd = random.Random(7)
    rows = [("hot", 0, rnd.randint(0, 9)) for _ in range(300)] + [("cold", 0, 1)] * 5
    df = _frame(spark, rows)
    chunked, info = assign_chunks(df, ["k"], F.col("pos"), rows_per_chunk=50)
    assert info.hot_keys == 1
    sizes = chunked.groupBy("k", "_chunk").count().collect()
    assert max(r["count"] for r in sizes if r["k"] == "hot") <= 60
    assert all(r["_chunk"] == 0 for r in sizes if r["k"] == "cold")
    plain, plain_info = no_chunks(df, ["k"])
    a = running(chunked, ["k"], [F.col("pos")], _aggs(), info).select("pos", "s", "l")
    b = running(plain, ["k"], [F.col("pos")], _aggs(), plain_info).select("pos", "s", "l")
    assert sorted(a.collect()) == sorted(b.collect())


def test_bursts_and_outliers_do_not_fill_a_chunk(spark):
    """One row long before all others, a burst and a slow tail: chunks stay near their size."""
    position = F.when(F.col("id") == 0, F.lit(-10 ** 15)).when(F.col("id") < 900, F.col("id")) \
        .otherwise(F.col("id") * 10 ** 9)
    df = spark.range(1000).select(F.lit("hot").alias("k"), position.alias("pos"), F.col("id").alias("v"))
    chunked, info = assign_chunks(df, ["k"], F.col("pos"), rows_per_chunk=90)
    sizes = chunked.groupBy("_chunk").agg(F.count("*").alias("n"), F.min("v").alias("first")).orderBy("_chunk").collect()
    assert info.active and max(r["n"] for r in sizes) <= 2 * 90
    assert [r["first"] for r in sizes] == sorted(r["first"] for r in sizes)


@settings(max_examples=5, deadline=None)
@given(rows=rows_strategy.filter(lambda rows: all(k for k, *_ in rows)), chunk=st.sampled_from([2, 5, 1000]),
       cut=st.integers(1, 40))
def test_later_rows_continue_from_totals(spark, rows, chunk, cut):
    """Rows that come in three parts get the same running values as rows that come at once."""
    df, before, last, got = _frame(spark, rows), None, None, []
    for part in (df.filter(F.col("pos") < cut), df.filter(F.col("pos").between(cut, cut + 9)), df.filter(F.col("pos") > cut + 9)):
        chunked, info = assign_chunks(part.withColumn("w", F.coalesce("v", F.lit(0))), ["k"], F.col("pos"), rows_per_chunk=chunk)
        values = running(chunked, ["k"], [F.col("pos")], _aggs(), info, before)
        lagged = previous_value(values, ["k"], [F.col("pos")], F.col("w"), "prev", info, last)
        got += [tuple(r) for r in lagged.select("pos", "s", "n", "lo", "hi", "f", "l", "x", "prev").collect()]
        newest = totals(chunked, ["k"], [F.col("pos")], [*_aggs(), Running("prev", "last", F.col("w"))], None if before is None
                        else before.join(last, "k"))
        old = before.join(last, "k").join(newest, "k", "left_anti") if before is not None else None
        kept = [tuple(r) for frame in (newest, old) if frame is not None for r in frame.collect()]
        whole = spark.createDataFrame(kept, newest.schema)
        before, last = whole.drop("prev"), whole.select("k", "prev")
    w = Window.partitionBy("k").orderBy("pos")
    prev = df.select("pos", F.lag(F.coalesce("v", F.lit(0))).over(w).alias("prev"))
    assert sorted(got, key=lambda r: r[0]) == sorted((tuple(r) for r in _expected(df).join(prev, "pos").collect()),
                                                    key=lambda r: r[0])


def test_chunks_are_spread_over_as_many_tasks_as_they_need(spark):
    rows = spark.range(4000).select(F.lit(1).alias("k"), F.col("id").alias("v"))
    chunked, chunking = assign_chunks(rows, ["k"], F.col("v"), rows_per_chunk=100)
    spread = spread_chunks(chunked, cluster_keys(["k"], chunking), chunking)
    sizes = spread.groupBy(F.spark_partition_id()).count().agg(F.sum("count"), F.max("count")).first()
    assert sizes[0] == 4000 and sizes[1] <= 600
