"""The window-based training flow equals a row-by-row model of the same rules, on random
raw lines."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tillflow.operators import category as cat_ops
from tillflow.operators import clean
from tillflow.plans.training import TrainingFlow

RAW = ("topic_partition int, topic_offset long, ingest_ts timestamp, src_file string, "
       "src_line long, InvoiceNo string, StockCode string, Description string, Quantity string, "
       "InvoiceDate string, UnitPrice string, CustomerID string, Country string")
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Random raw lines, made up for the test, including unreadable cells and copies.
line = st.tuples(
    st.sampled_from(["c1", "c2", "c3"]),
    st.sampled_from(["A", "B", "C", None]),
    st.sampled_from(["MUG", "LAMP ", " MUG", "VASE", "null"]),
    st.sampled_from(["3", "-1", "-2", "1", "0", "x", "5"]),
    st.sampled_from(["2021-01-01 10:00:00", "1/2/2021 9:05", "2021-02-30 10:00:00"]),
    st.sampled_from(["2.50", "1.00", "-5.00", "3,00"]),
    st.sampled_from(["100", "C101", ""]),
    st.booleans())


FEATURES = ["CustomerID", "Count", "Min", "Max", "Sum", "Mean", "categ_0", "categ_2", "QuantityCanceled"]


def _customer_features(customer: str, lines) -> list[tuple]:
    """Feature rows of one customer, line by line in arrival order."""
    ledgers, cancelled, amounts, out = {}, {}, [], []
    for r in lines:
        if not r.valid:
            continue
        entry = ledgers.setdefault(r.StockCode, {"bought": 0, "cancelled": 0, "first": r})
        entry["bought"] += max(int(r.qty), 0)
        entry["cancelled"] += max(-int(r.qty), 0)
        first = entry["first"]
        if entry["bought"] <= entry["cancelled"] or pd.isna(first.Category):
            continue
        amounts.append((first.price * entry["bought"], int(first.Category)))
        cancelled[first.Description] = entry["cancelled"]
        every = [a for a, _ in amounts]
        means = [[a for a, c in amounts if c == k] or [0.0] for k in (0, 2)]
        out.append((customer, len(every), min(every), max(0.0, *every), sum(every), sum(every) / len(every),
                    *[sum(m) / len(m) for m in means], sum(cancelled.values())))
    return out


def _row_model(spark, lines_df, cats_df):
    typed = clean.typed_raw_fields(clean.drop_missing_keys(clean.distinct_messages(lines_df)))
    rows = cat_ops.join_category_trimmed(typed, cat_ops.category_dimension(cats_df)).toPandas()
    rows = rows.sort_values(["ingest_ts", "topic_partition", "topic_offset"])
    rows = rows.rename(columns={c: c.removeprefix("_") for c in ("_qty", "_price", "_valid")})
    out = [r for customer, group in rows.groupby("CustomerID")
           for r in _customer_features(customer, group.itertuples(index=False))]
    return pd.DataFrame(out, columns=FEATURES)


@settings(max_examples=8, deadline=None)
@given(lines=st.lists(line, min_size=1, max_size=40))
@example(lines=[("c1", "A", "MUG", "x", "2021-01-01 10:00:00", "2.50", "100", False)])
def test_windows_equal_row_by_row_model(spark, lines):
    data = []
    for i, (cust, stock, desc, qty, date, price, inv, copy) in enumerate(lines):
        row = (i % 3, i, T0 + dt.timedelta(minutes=i // 2), "f.csv", i + 1, inv, stock, desc, qty,
               date, price, cust, "UK")
        data.append(row)
        if copy:
            data.append(row)
    lines_df = spark.createDataFrame(data, RAW)
    cats_df = spark.createDataFrame([(1, "MUG", "0"), (2, "LAMP", "2"), (3, "VASE", "n/a")],
                                    "row_no long, key string, value string")
    batch = TrainingFlow(lines_df, cats_df).changelog.toPandas()
    model = _row_model(spark, lines_df, cats_df)
    cols = ["Count", "Min", "Max", "Sum", "Mean", "categ_0", "categ_2", "QuantityCanceled"]
    got = batch.sort_values(["CustomerID", "Count"])[["CustomerID"] + cols].reset_index(drop=True)
    want = model.sort_values(["CustomerID", "Count"])[["CustomerID"] + cols].reset_index(drop=True)
    pd.testing.assert_frame_equal(got.astype({"Count": "int64", "QuantityCanceled": "int64"}),
                                  want.astype({"Count": "int64", "QuantityCanceled": "int64"}),
                                  check_exact=False, rtol=1e-9, check_dtype=False)
