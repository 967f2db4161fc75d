"""Running per-customer features over categorised ledger rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.hashing import seeded_bit
from tillflow.operators.scan import Chunking, Running, previous_value, running

N_CATEGORIES = 5
# Money is summed as an exact decimal so totals do not depend on summation order.
MONEY = "decimal(38,10)"

FEATURE_COLUMNS = ["CustomerID", "Count", "InvoiceDate", "Min", "Max", "Mean", "Sum",
                   "categ_0", "categ_1", "categ_2", "categ_3", "categ_4",
                   "QuantityCanceled", "Churn"]
FEATURE_SCHEMA = ("CustomerID string, Count long, InvoiceDate timestamp, Min double, Max double, "
                  "Mean double, Sum double, categ_0 double, categ_1 double, categ_2 double, "
                  "categ_3 double, categ_4 double, QuantityCanceled int, Churn int")
# The twelve served features, in the order the prediction record lists them.
SERVED_FEATURES = ["Count", "Sum", "Min", "Max", "Mean", "categ_0", "categ_1", "categ_2",
                   "categ_3", "categ_4", "QuantityCanceled", "Churn"]
# The six model inputs, in the order the segmentation model reads them.
MODEL_INPUTS = ["Mean", "categ_0", "categ_1", "categ_2", "categ_3", "categ_4"]


def line_amount(df: DataFrame) -> DataFrame:
    """``amount`` = the ledger's first price times its running purchased quantity."""
    return df.withColumn("amount", (F.col("UnitPrice") * F.col("Quantity")).cast("double"))


def stat_aggregates() -> list[Running]:
    """What the statistics of a customer are made of: count, extremes and sum of ``amount``, and
    sum and count in each category."""
    amount, cat = F.col("amount"), F.col("Category")
    money = amount.cast(MONEY)
    aggs = [Running("Count", "count", F.lit(1)),
            Running("Min", "min", amount),
            Running("_max", "max", amount),
            Running("_sum", "sum", money)]
    for k in range(N_CATEGORIES):
        aggs.append(Running(f"_s{k}", "sum", F.when(cat == k, money)))
        aggs.append(Running(f"_n{k}", "count", F.when(cat == k, F.lit(1))))
    return aggs


def with_statistics(df: DataFrame) -> DataFrame:
    """Max, Sum, Mean and categ_0 .. categ_4 from the columns of :func:`stat_aggregates`."""
    out = (df.withColumn("Max", F.greatest(F.col("_max"), F.lit(0.0)))
             .withColumn("Sum", F.col("_sum").cast("double"))
             .withColumn("Mean", F.col("Sum") / F.col("Count")))
    for k in range(N_CATEGORIES):
        out = out.withColumn(
            f"categ_{k}",
            F.when(F.col(f"_n{k}") > 0, F.col(f"_s{k}").cast("double") / F.col(f"_n{k}"))
             .otherwise(F.lit(0.0)))
    return out.drop("_max", "_sum", *[f"_s{k}" for k in range(N_CATEGORIES)],
                    *[f"_n{k}" for k in range(N_CATEGORIES)])


def running_stats(df: DataFrame, order: list[Column], chunking: Chunking,
                  extra: list[Running] | None = None, before: DataFrame | None = None) -> DataFrame:
    """Count, Min, Max (never below 0), Sum and Mean of ``amount`` per customer, and
    the per-category running means categ_0 .. categ_4 (0 until a category occurs;
    categories outside 0-4 count only in the totals).  ``extra`` running
    aggregates over the same customer frame are computed in the same pass.  ``before`` has
    the totals of the customers' earlier rows."""
    return with_statistics(running(df, ["CustomerID"], order, stat_aggregates() + list(extra or []), chunking, before))


def cancelled_delta(df: DataFrame, order: list[Column], chunking: Chunking,
                    desc_col: str = "Description", before: DataFrame | None = None) -> DataFrame:
    """Add ``_qc_delta``: how much this row changes its description's latest
    ``QuantityCanceled``.  The running sum of the deltas per customer is the sum
    over descriptions of each description's latest value; products sharing a
    description overwrite each other, so it can go down.  ``before`` has the latest value
    of earlier rows (see :func:`latest_cancelled`)."""
    prev = previous_value(df, ["CustomerID", desc_col], order, F.col("QuantityCanceled"),
                          "_qc_prev", chunking, before)
    return (prev.withColumn("_qc_delta",
                            F.col("QuantityCanceled") - F.coalesce(F.col("_qc_prev"), F.lit(0)))
            .drop("_qc_prev"))


def latest_cancelled() -> Running:
    """A description's latest ``QuantityCanceled``."""
    return Running("_qc_prev", "last", F.col("QuantityCanceled"))


def cancelled_total() -> Running:
    """Running sum of ``_qc_delta`` per customer (see :func:`cancelled_delta`)."""
    return Running("_qc_total", "sum", F.col("_qc_delta"))


def current_rows(customers: DataFrame, seed: int) -> DataFrame:
    """Feature rows of customers from their totals: those of :func:`stat_aggregates`, the
    cancelled total and ``_date``, the date of the latest row."""
    rows = with_statistics(customers) \
        .withColumn("InvoiceDate", F.timestamp_seconds("_date")) \
        .withColumn("QuantityCanceled", F.col("_qc_total").cast("int"))
    return churn_label(rows, seed).select(*FEATURE_COLUMNS)


def churn_label(df: DataFrame, seed: int) -> DataFrame:
    """Placeholder churn label: a 0/1 function of (seed, CustomerID, Count) only."""
    return df.withColumn("Churn", seeded_bit(seed, F.col("CustomerID"), F.col("Count")))


def latest_per_customer(changelog: DataFrame) -> DataFrame:
    """The current feature row of each customer: the one with the highest Count.

    ``max_by`` over a struct is a plain aggregation (partial aggregation before
    the shuffle, no sort), so a customer with many rows costs no hot task."""
    cols = [c for c in changelog.columns if c != "CustomerID"]
    agg = changelog.groupBy("CustomerID").agg(F.max_by(F.struct(*cols), F.col("Count")).alias("_r"))
    return agg.select("CustomerID", *[F.col(f"_r.{c}").alias(c) for c in cols])
