"""Streams equal their batch forms across micro-batches and restarts (small rows
made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from tillflow.operators.scoring import load_model, score
from tillflow.session import new_work_dir
from tillflow.streaming import commit
from tillflow.tables import read_table
BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _run_rounds(spark, rounds, schema, start):
    work = new_work_dir(spark, "stream_test")
    source, checkpoint = f"{work}/source", f"{work}/checkpoint"
    for rows in rounds:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        query = start(source, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
    return work


def test_table_of_changes_keeps_the_newest_row_of_each_key(spark, monkeypatch):
    monkeypatch.setattr(commit, "WHOLE_EVERY", 3)
    table, want = new_work_dir(spark, "changes"), {}
    for number in range(8):
        rows = [(k, number) for k in range(number % 4, 10, 3)]
        commit.commit_changes(spark.createDataFrame(rows, "k long, v long"), table, ["k"], number)
        earlier = commit.read_changes(spark, table, ["k"], ("single", number))
        assert earlier is None if number == 0 else {r["k"]: r["v"] for r in earlier.collect()} == want
        want |= dict(rows)
        assert {r["k"]: r["v"] for r in commit.read_changes(spark, table, ["k"]).collect()} == want
