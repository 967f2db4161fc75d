"""Subtree totals of trees of any depth, by parallel tree contraction.

A round takes two steps.  Compress: chains of nodes with a single child are cut out, each
node pointing to the end of its chain; pointers double their reach in every join, so a long
chain takes few joins.  Rake: childless nodes are cut off and give their totals to their
parents.  What is left is at most half as many nodes.  When none is left, the rounds are gone
through backwards, and each node of a chain gets its total from the chain's end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.spread import join_spread
from tillflow.session import new_work_dir


def _chains(nodes: DataFrame, single: DataFrame, values: list[str], folder: str) -> DataFrame:
    """Nodes with a single child: ``(node, end, top, above, *values)``.

    ``end`` is the first node further down that has no or several children, ``values`` are
    summed from the node to just above that end.  The topmost node of a chain has ``top``
    true, and ``above`` is its parent.
    """
    spark = nodes.sparkSession
    below = single.select(F.col("only").alias("node"), F.lit(True).alias("_inside"))
    ends = single.select(F.col("node").alias("end"), F.lit(True).alias("_more"))
    nodes.join(single, "node").join(below, "node", "left").withColumnRenamed("only", "end") \
        .join(ends, "end", "left") \
        .select("node", "end", F.col("_inside").isNull().alias("top"), F.col("parent").alias("above"),
                F.col("_more").isNull().alias("done"), *values, F.lit(0).alias("step")) \
        .write.parquet(f"{folder}/0")
    step = 0
    while True:
        # Rows that were done in an earlier step are not written again.
        known = spark.read.parquet(*[f"{folder}/{i}" for i in range(step + 1)])
        open_rows = known.filter(~F.col("done") & (F.col("step") == step))
        if open_rows.isEmpty():
            return known.filter("done").select("node", "end", "top", "above", *values)
        # Each open row points to another node of its chain, and no two to the same one.
        reached = known.filter(F.col("done") | (F.col("step") == step)).select(
            F.col("node").alias("end"), F.col("end").alias("_end"), F.col("done").alias("_done"),
            *[F.col(v).alias(f"_{v}") for v in values])
        step += 1
        open_rows.join(reached, "end").select(
            "node", F.col("_end").alias("end"), "top", "above", F.col("_done").alias("done"),
            *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values], F.lit(step).alias("step")) \
            .write.parquet(f"{folder}/{step}")


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """Sum columns over the subtree of every node, the node itself included.

    ``tree`` has one row ``(node long, parent long, *values long)`` for each node; the parent
    of a root is null.  Returns ``(node, *values)``.  A node may have any number of children.
    Rounds are written to the shared checkpoint folder.
    """
    spark = tree.sparkSession
    work = new_work_dir(spark, "tree_contraction")
    tree.select("node", "parent", *values).write.parquet(f"{work}/open/0")
    turn = 0
    while True:
        nodes = spark.read.parquet(f"{work}/open/{turn}")
        if nodes.isEmpty():
            break
        nodes.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")) \
            .agg(F.count(F.lit(1)).alias("children"), F.min("node").alias("only")) \
            .write.parquet(f"{work}/children/{turn}")
        children = spark.read.parquet(f"{work}/children/{turn}")
        single = children.filter("children = 1").select("node", "only")
        chains = _chains(nodes, single, values, f"{work}/chains/{turn}")
        tops = chains.filter("top")

        # The end of a chain moves up to the parent of the chain's top.
        moved = tops.select(F.col("end").alias("node"), "above", F.lit(True).alias("moved"))
        nodes.join(single, "node", "left_anti").join(moved, "node", "left") \
            .join(children.select("node", F.lit(True).alias("inner")), "node", "left") \
            .select("node", F.when(F.col("moved"), F.col("above")).otherwise(F.col("parent")).alias("parent"),
                    F.col("inner").isNotNull().alias("inner"), *values) \
            .write.parquet(f"{work}/ends/{turn}")
        ends = spark.read.parquet(f"{work}/ends/{turn}")
        given = tops.select(F.col("above").alias("node"), *values) \
            .union(ends.filter("NOT inner").select(F.col("parent").alias("node"), *values)) \
            .groupBy("node").agg(*[F.sum(v).alias(f"_{v}") for v in values])
        ends.filter("inner").join(given, "node", "left") \
            .select("node", "parent", *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values]) \
            .write.parquet(f"{work}/open/{turn + 1}")
        turn += 1

    totals = tree.select("node", *values).limit(0)
    for back in reversed(range(turn)):
        raked = spark.read.parquet(f"{work}/ends/{back}").filter("NOT inner").select("node", *values)
        totals = totals.union(raked)
        chains = spark.read.parquet(f"{work}/chains/{back}/*").filter("done") \
            .withColumn("block", F.pmod(F.xxhash64("node"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions")))))
        below = totals.select(F.col("node").alias("end"), *[F.col(v).alias(f"_{v}") for v in values])
        join_spread(chains.select("node", "end", "block", *values), below, "end") \
            .select("node", *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values]) \
            .write.parquet(f"{work}/totals/{back}")
        totals = totals.union(spark.read.parquet(f"{work}/totals/{back}"))
    return totals
