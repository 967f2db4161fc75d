"""Message de-duplication, key checks and typing of raw invoice lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import parse, text

MESSAGE_KEY = ["topic_partition", "topic_offset"]


def distinct_messages(df: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """One row per topic message: redelivered copies share (topic_partition,
    topic_offset) and are identical, so any copy stands for the message.

    ``extra_keys`` may name columns that are equal on all copies (such as the
    customer a frame is already partitioned by); adding them lets Spark reuse that
    partitioning instead of shuffling again.
    """
    return df.dropDuplicates((extra_keys or []) + MESSAGE_KEY)


def drop_adjacent_copies(df: DataFrame, partition: list[str], order: list[Column]) -> DataFrame:
    """Drop redelivered copies within window partitions sorted by ``order``.

    Copies are identical rows with the same (topic_partition, topic_offset); when
    ``partition`` and ``order`` are equal on copies, they sort next to each other,
    so a lag in the sort order that a later window over the same specification
    needs finds them without an aggregation or another sort."""
    w = Window.partitionBy(*partition).orderBy(*order)
    same = ((F.lag("topic_partition").over(w) == F.col("topic_partition"))
            & (F.lag("topic_offset").over(w) == F.col("topic_offset")))
    flagged = df.withColumn("_is_copy", F.coalesce(same, F.lit(False)))
    return flagged.filter(~F.col("_is_copy")).drop("_is_copy")


def drop_missing_keys(df: DataFrame, cols: tuple[str, ...] = ("Description", "CustomerID")) -> DataFrame:
    """Keep rows whose key cells are all present (not null, '' or 'null', exactly)."""
    cond = None
    for c in cols:
        p = text.is_present(F.col(c))
        cond = p if cond is None else cond & p
    return df.filter(cond)


def typed_raw_fields(df: DataFrame) -> DataFrame:
    """Add typed ``_qty`` (int), ``_price`` (double), ``_date_epoch`` (long),
    ``_date_ts`` (timestamp) and ``_valid`` (all of them plus a non-empty
    InvoiceNo) to raw invoice lines."""
    inv = F.col("InvoiceNo")
    return (df
            .withColumn("_qty", parse.int_text(F.col("Quantity"), "int"))
            .withColumn("_price", parse.price_text(F.col("UnitPrice")))
            .withColumn("_date_ts", parse.invoice_date_ts(F.col("InvoiceDate")))
            .withColumn("_date_epoch", F.unix_seconds(F.col("_date_ts")))
            .withColumn("_valid", inv.isNotNull() & (inv != "") & F.col("_qty").isNotNull()
                        & F.col("_price").isNotNull() & F.col("_date_ts").isNotNull()))


def field_failures(df: DataFrame) -> Column:
    """Array of failed field checks of a typed raw line (see :func:`typed_raw_fields`)."""
    inv = F.col("InvoiceNo")
    checks = [
        (inv.isNull() | (inv == ""), "empty_invoice_no"),
        (F.col("_qty").isNull(), "bad_quantity"),
        (F.col("_price").isNull(), "bad_price"),
        (F.col("_date_ts").isNull(), "bad_date"),
    ]
    return F.filter(F.array(*[F.when(c, F.lit(r)) for c, r in checks]), lambda x: x.isNotNull())


def cast_raw_fields(df: DataFrame) -> DataFrame:
    """Quantity as int and UnitPrice as double where the text allows, and ``valid``."""
    q = parse.int_text(F.col("Quantity"), "int")
    p = parse.price_text(F.col("UnitPrice"))
    return df.select(*MESSAGE_KEY, q.alias("Quantity"), p.alias("UnitPrice"),
                     (q.isNotNull() & p.isNotNull()).alias("valid"))
