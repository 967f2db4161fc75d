"""The training feature flow: raw invoice lines to the running customer feature changelog.

Plan shape: scan -> key filter -> typing -> hot-customer chunking -> ONE exchange on
(CustomerID, chunk) -> de-duplication, ledger window, net-positive filter,
broadcast category join, customer windows -> feature rows.  Every window and the
de-duplication are clustered on a superset of (CustomerID, chunk), so the single
exchange serves them all.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators import category as cat_ops
from tillflow.operators import clean, features, ledger
from tillflow.operators.scan import CHUNK, HOT, Running, assign_chunks, cluster_keys, spread_rows, totals, window_keys

ARRIVAL_COLS = ["ingest_ts", "topic_partition", "topic_offset"]
MISSING_STOCK_CODE = "\u0000no stock code"
DEFAULT_SEED = 42


def arrival_order() -> list[Column]:
    return [F.col(c) for c in ARRIVAL_COLS]


@dataclass(frozen=True)
class FlowOptions:
    """Knobs shared by the feature flows.

    ``rows_per_chunk`` bounds the rows of one customer that a single window task
    sorts; customers above it are cut into arrival-ordered chunks.
    """

    seed: int = DEFAULT_SEED
    rows_per_chunk: int = 500_000
    max_hot_keys: int = 10_000


@dataclass(frozen=True)
class FlowTotals:
    """What the flow keeps of the lines it has seen: one row per ledger, per description of a
    customer, and per customer.  Later lines continue from it."""

    ledgers: DataFrame
    descriptions: DataFrame
    customers: DataFrame


FLOW_TOTAL_KEYS = {"ledgers": ["CustomerID", "_stock_key"], "descriptions": ["CustomerID", "Description"],
                   "customers": ["CustomerID"]}


class TrainingFlow:
    """Lazily built stages of the training flow over raw lines and category rows."""

    def __init__(self, lines: DataFrame, category_source: DataFrame,
                 options: FlowOptions = FlowOptions(), position: Column | None = None,
                 before: FlowTotals | None = None):
        """``position`` is a long that grows along arrival order within a customer,
        used to cut hot customers into chunks (default: ingest time in microseconds).
        ``before`` has the totals after all lines that arrived earlier than ``lines``."""
        self.lines = lines
        self.category_source = category_source
        self.options = options
        self.before = before or FlowTotals(None, None, None)
        self.position = position if position is not None else F.unix_micros(F.col("ingest_ts"))

    @cached_property
    def dimension(self) -> DataFrame:
        return cat_ops.category_dimension(self.category_source)

    @cached_property
    def _prepared(self):
        raw = self.lines.select(
            "topic_partition", "topic_offset", "ingest_ts", "InvoiceNo", "StockCode",
            "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID")
        present = clean.drop_missing_keys(raw)
        # The ledger key with a stand-in for a missing stock code (its own key value).
        typed = clean.typed_raw_fields(present).withColumn(
            "_stock_key", F.coalesce(F.col("StockCode"), F.lit(MISSING_STOCK_CODE)))
        chunked, chunking = assign_chunks(
            typed, ["CustomerID"], self.position,
            rows_per_chunk=self.options.rows_per_chunk, max_hot_keys=self.options.max_hot_keys)
        clustered = spread_rows(chunked, cluster_keys(["CustomerID"], chunking), self.lines.count())
        unique = clean.drop_adjacent_copies(
            clustered, window_keys(["CustomerID", "_stock_key"], chunking), arrival_order())
        return unique, chunking

    @property
    def messages(self) -> DataFrame:
        """Distinct messages with present keys, typed, clustered by customer chunk."""
        return self._prepared[0]

    @property
    def chunking(self):
        return self._prepared[1]

    @cached_property
    def valid(self) -> DataFrame:
        return self.messages.filter(F.col("_valid"))

    @cached_property
    def ledger(self) -> DataFrame:
        """Running ledger rows with the internal first-line columns."""
        return ledger.quantity_ledger(self.valid, arrival_order(), self.chunking,
                                      key=FLOW_TOTAL_KEYS["ledgers"], before=self.before.ledgers)

    @cached_property
    def categorised(self) -> DataFrame:
        """Net-positive ledger rows with the category of their first description
        (trimmed); ``Category`` is null where the dimension has none."""
        pos = ledger.net_positive(self.ledger)
        return cat_ops.join_category_trimmed(pos, self.dimension, desc_col="_first_desc")

    @cached_property
    def accepted(self) -> DataFrame:
        """Categorised rows in the shape of the category lookup's output, with amount."""
        rows = self.categorised.filter(F.col("Category").isNotNull())
        shaped = rows.select(
            "topic_partition", "topic_offset", "ingest_ts", "CustomerID", CHUNK, HOT,
            F.col("_first_desc").alias("Description"),
            F.col("_first_epoch").alias("InvoiceDate"),
            "Quantity", F.col("_first_price").alias("UnitPrice"), "Category", "QuantityCanceled")
        return features.line_amount(shaped)

    @cached_property
    def changes(self) -> DataFrame:
        """Accepted rows with the change each makes to the customer's cancelled total."""
        return features.cancelled_delta(self.accepted, arrival_order(), self.chunking,
                                        before=self.before.descriptions)

    @cached_property
    def stats(self) -> DataFrame:
        return features.running_stats(self.changes, arrival_order(), self.chunking,
                                      extra=[features.cancelled_total()], before=self.before.customers)

    @property
    def totals(self) -> FlowTotals:
        """The totals after these lines, of the keys that they touch."""
        def after(rows: DataFrame, name: str, aggs: list[Running]) -> DataFrame:
            return totals(rows, FLOW_TOTAL_KEYS[name], arrival_order(), aggs, getattr(self.before, name))
        customer = [*features.stat_aggregates(), features.cancelled_total(), Running("_date", "last", F.col("InvoiceDate"))]
        return FlowTotals(after(self.valid, "ledgers", ledger.ledger_aggregates()),
                          after(self.accepted, "descriptions", [features.latest_cancelled()]),
                          after(self.changes, "customers", customer))

    @cached_property
    def changelog_with_source(self) -> DataFrame:
        """Feature rows plus the message that produced each (topic_partition,
        topic_offset) and the time it became available (``available_at``)."""
        rows = features.churn_label(self.stats, self.options.seed)
        return rows.select(
            "CustomerID", "Count", F.timestamp_seconds("InvoiceDate").alias("InvoiceDate"),
            "Min", "Max", "Mean", "Sum", *[f"categ_{k}" for k in range(features.N_CATEGORIES)],
            F.col("_qc_total").cast("int").alias("QuantityCanceled"), "Churn",
            "topic_partition", "topic_offset", F.col("ingest_ts").alias("available_at"))

    @property
    def changelog(self) -> DataFrame:
        return self.changelog_with_source.select(*features.FEATURE_COLUMNS)

    @cached_property
    def latest(self) -> DataFrame:
        """The current feature row of every customer (the changelog row with the
        highest Count), computed directly as aggregates of the accepted rows.

        The last running value is the aggregate over all rows, so no customer-level
        sort or window is needed: counts, sums, minima and maxima combine map-side,
        the date is that of the customer's last accepted row, and the cancelled
        total sums each description's last value."""
        acc = self.accepted
        arrival = F.struct(*[F.col(c) for c in ARRIVAL_COLS])
        money = F.col("amount").cast(features.MONEY)
        cat = F.col("Category")
        n_cat = range(features.N_CATEGORIES)
        # One pass: per (customer, description) partial aggregates, then per customer.
        per_desc = acc.groupBy("CustomerID", "Description").agg(
            F.count(F.lit(1)).alias("_n"), F.min("amount").alias("_min"),
            F.max("amount").alias("_max"), F.sum(money).alias("_sum"),
            *[F.sum(F.when(cat == k, money)).alias(f"_s{k}") for k in n_cat],
            *[F.count(F.when(cat == k, F.lit(1))).alias(f"_n{k}") for k in n_cat],
            F.max_by("QuantityCanceled", arrival).alias("_qc"),
            F.max(arrival).alias("_last"), F.max_by("InvoiceDate", arrival).alias("_date"))
        per_cust = per_desc.groupBy("CustomerID").agg(
            F.sum("_n").alias("Count"), F.min("_min").alias("Min"), F.max("_max").alias("_max"),
            F.sum("_sum").alias("_sum"), *[F.sum(f"_s{k}").alias(f"_s{k}") for k in n_cat],
            *[F.sum(f"_n{k}").alias(f"_n{k}") for k in n_cat],
            F.sum("_qc").alias("_qc_total"), F.max_by("_date", "_last").alias("_date"))
        return features.current_rows(per_cust, self.options.seed)

    def persist(self) -> TrainingFlow:
        """Keep the de-duplicated messages, the categorised ledger rows and the changes once
        they are computed, so writing changelog, quarantine and totals runs the
        flow once.  Lost blocks are recomputed from lineage."""
        from pyspark import StorageLevel
        self.__dict__["_prepared"] = (self.messages.persist(StorageLevel.MEMORY_AND_DISK),
                                      self.chunking)
        self.__dict__["categorised"] = self.categorised.persist(StorageLevel.MEMORY_AND_DISK)
        self.__dict__["changes"] = self.changes.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def unpersist(self) -> None:
        self.messages.unpersist()
        self.categorised.unpersist()
        self.changes.unpersist()

    @cached_property
    def quarantine(self) -> DataFrame:
        """One row per quarantined message and reason: field checks that failed,
        and 'no_category' for net-positive rows whose description has no category."""
        bad_fields = (self.messages.filter(~F.col("_valid"))
                      .select("topic_partition", "topic_offset",
                              F.explode(clean.field_failures(self.messages)).alias("reason")))
        no_category = (self.categorised.filter(F.col("Category").isNull())
                       .select("topic_partition", "topic_offset", F.lit("no_category").alias("reason")))
        return bad_fields.unionByName(no_category)


def training_features(lines: DataFrame, category_source: DataFrame,
                      options: FlowOptions = FlowOptions()) -> DataFrame:
    """Feature changelog of the training flow (one row per accepted line)."""
    return TrainingFlow(lines, category_source, options).changelog
