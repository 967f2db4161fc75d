"""Quantity ledgers: running purchased and cancelled quantity per product key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions import text
from tillflow.operators.scan import Chunking, Running, running

LEDGER_KEY = ["CustomerID", "StockCode"]


def ledger_aggregates() -> list[Running]:
    """What a ledger keeps of typed lines: both quantities, and details of the first line."""
    q = F.col("_qty").cast("long")
    return [
        Running("Quantity", "sum", F.greatest(q, F.lit(0).cast("long"))),
        Running("QuantityCanceled", "sum", F.greatest(-q, F.lit(0).cast("long"))),
        Running("_first_invoice", "first", text.strip_cancel_prefix(F.col("InvoiceNo"))),
        Running("_first_desc", "first", F.col("Description")),
        Running("_first_date", "first", F.col("InvoiceDate")),
        Running("_first_price", "first", F.col("_price")),
        Running("_first_epoch", "first", F.col("_date_epoch")),
    ]


def quantity_ledger(lines: DataFrame, order: list[Column], chunking: Chunking,
                    key: list[str] | None = None, before: DataFrame | None = None) -> DataFrame:
    """Running ledger of typed, valid raw lines (see ``clean.typed_raw_fields``).

    Per key: ``Quantity`` is the running sum of positive quantities and
    ``QuantityCanceled`` the running sum of -q over negative ones (64-bit).  The
    invoice number (cancellation prefix removed), description, date text, price
    and parsed date stay those of the key's first line.  ``before`` has the ledgers' totals
    after earlier lines.
    """
    return running(lines, key or LEDGER_KEY, order, ledger_aggregates(), chunking, before)


def ledger_rows(ledger: DataFrame) -> DataFrame:
    """The ledger in its published shape, one row per message."""
    return ledger.select(
        "topic_partition", "topic_offset", "CustomerID", "StockCode",
        F.col("_first_invoice").alias("InvoiceNo"),
        F.col("_first_desc").alias("Description"),
        F.col("_first_date").alias("InvoiceDate"),
        F.col("_first_price").alias("UnitPrice"),
        "Quantity", "QuantityCanceled")


def net_positive(ledger: DataFrame) -> DataFrame:
    """Rows whose running purchases exceed running cancellations; nothing is retracted."""
    return ledger.filter(F.col("Quantity") - F.col("QuantityCanceled") > 0)


def live_ledger(lines: DataFrame) -> DataFrame:
    """The live flow's ledger: each line stands alone, q >= 0 gives (2q, 0) and
    q < 0 gives (q, -q), as the live job computes it (it keeps no state).  A true
    accumulating ledger is :func:`quantity_ledger` on a three-part key."""
    q = F.col("Quantity").cast("long")
    return (lines
            .withColumn("QuantityCanceled", F.when(q >= 0, F.lit(0).cast("long")).otherwise(-q))
            .withColumn("Quantity", F.when(q >= 0, q * 2).otherwise(q)))


def ledger_final_state(valid_lines: DataFrame) -> DataFrame:
    """Per (CustomerID, StockCode), the ledger's value after its last line.

    The last running sum is the key's total, so this is a plain aggregation of the
    valid typed lines: partial (map-side) aggregation, no sort and no hot task.
    """
    q = F.col("_qty").cast("long")
    zero = F.lit(0).cast("long")
    arrival = F.struct("ingest_ts", "topic_partition", "topic_offset")
    agg = (valid_lines.groupBy("CustomerID", "StockCode")
           .agg(F.min_by(F.struct(F.col("Description").alias("d"), F.col("_price").alias("p")),
                         arrival).alias("_first"),
                F.sum(F.greatest(q, zero)).alias("Quantity"),
                F.sum(F.greatest(-q, zero)).alias("QuantityCanceled"),
                F.count(F.lit(1)).alias("lines")))
    return agg.select("CustomerID", "StockCode",
                      F.col("_first.d").alias("Description"),
                      F.col("_first.p").alias("UnitPrice"),
                      "Quantity", "QuantityCanceled",
                      (F.col("Quantity") - F.col("QuantityCanceled")).alias("net"),
                      "lines")
