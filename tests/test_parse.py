"""Parsers of text cells accept the whole cell or nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillflow.functions.parse import int_text, invoice_date_ts, long_text_unsigned_plus, price_text


def test_a_line_end_after_the_digits_is_not_accepted(spark):
    df = spark.createDataFrame([("7",), ("7\n",)], "cell string")
    parsed = df.select(int_text(F.col("cell")), long_text_unsigned_plus(F.col("cell")), price_text(F.col("cell"))).collect()
    assert [tuple(r) for r in parsed] == [(7, 7, 7.0), (None, None, None)]
    dates = spark.createDataFrame([("1/2/2024 3:04",), ("1/2/2024 3:04\n",)], "cell string")
    assert [r[0] is None for r in dates.select(invoice_date_ts(F.col("cell"))).collect()] == [False, True]
