"""The churn placeholder: seeded, balanced, and independent of partitioning."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tillflow.operators.features import churn_label


def test_churn_is_balanced_seeded_and_partition_free(spark, data_root):
    keys = spark.read.parquet(os.path.join(data_root, "sf0.01", "invoice_lines.parquet")).select(
        F.col("CustomerID"), F.col("topic_offset").alias("Count")).distinct()
    assert keys.count() >= 10_000
    a = churn_label(keys, 42)
    share = a.agg(F.avg("Churn")).first()[0]
    assert 0.45 <= share <= 0.55
    b = churn_label(keys.repartition(13, "Count"), 42)
    assert a.exceptAll(b).count() == 0
    c = churn_label(keys, 7)
    assert a.join(c, ["CustomerID", "Count"]).filter(a["Churn"] != c["Churn"]).count() > 0
