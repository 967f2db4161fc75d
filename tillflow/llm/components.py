"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.session import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges (a, b)`` with the smallest node it is connected to.

    Returns ``(node, component)``.  In each round a node takes the smallest label among
    its neighbours and then that label's own label, so long chains halve.  Rounds are
    written to the shared checkpoint folder and go on until no label changes.
    """
    spark = edges.sparkSession
    work = new_work_dir(spark, "components")
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both.filter("a <> b").distinct().write.parquet(f"{work}/edges")
    both = spark.read.parquet(f"{work}/edges")
    both.groupBy("a").agg(F.min("b").alias("low")) \
        .select(F.col("a").alias("node"), F.least("a", "low").alias("component")).write.parquet(f"{work}/0")
    turn = 0
    while True:
        labels = spark.read.parquet(f"{work}/{turn}")
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("component").alias("low"))
        lower = labels.join(near.withColumnRenamed("a", "node"), "node") \
            .select("node", F.col("component").alias("before"), F.least("component", "low").alias("low"))
        further = labels.select(F.col("node").alias("low"), F.col("component").alias("lowest"))
        lower.join(further, "low").select("node", "before", F.least("low", "lowest").alias("component")) \
            .write.parquet(f"{work}/{turn + 1}")
        turn += 1
        found = spark.read.parquet(f"{work}/{turn}")
        if found.filter("before <> component").isEmpty():
            return found.select("node", "component")
