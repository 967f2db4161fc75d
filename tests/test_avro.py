"""Avro records against worked bytes and round trips; all values are made up for the tests."""

from __future__ import annotations

import struct

from hypothesis import given, settings
from hypothesis import strategies as st

from tillflow.session import ship_package
from tillflow.sources.avro import avro_decoder, encode_avro

SCHEMA = "name string, n long, price double, k int"
ROW = st.tuples(st.text(st.characters(codec="utf-8"), max_size=90), st.integers(-2**63, 2**63 - 1),
                st.floats(allow_nan=False), st.integers(-2**31, 2**31 - 1))


def encoded(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    ship_package(spark)
    return df.select("*", encode_avro(*df.columns).alias("body"))


def test_worked_bytes(spark):
    rows = [("é", 0, 1.5, -1), ("a" * 64, 64, -0.0, 2**31 - 1)]
    want = [b"\x04\xc3\xa9\x00" + struct.pack("<d", 1.5) + b"\x01",
            b"\x80\x01" + b"a" * 64 + b"\x80\x01" + struct.pack("<d", -0.0) + b"\xfe\xff\xff\xff\x0f"]
    assert [bytes(r["body"]) for r in encoded(spark, rows).collect()] == want


@settings(max_examples=8, deadline=None)
@given(rows=st.lists(ROW, min_size=1, max_size=50))
def test_round_trip(spark, rows):
    found = encoded(spark, rows).select(avro_decoder(SCHEMA)("body").alias("r")).collect()
    assert [tuple(r["r"]) for r in found] == rows


def test_broken_records_give_null(spark):
    body = bytes(encoded(spark, [("some text", 300, 2.0, 5)]).first()["body"])
    broken = [None, b"", body + b"\x00", b"\x01" + body, b"\x04\xff\xfe" + body[10:], b"\xff" * 30,
              *[body[:n] for n in range(len(body))]]
    df = spark.createDataFrame([(i, b) for i, b in enumerate([*broken, body])], "i int, body binary")
    found = {r["i"]: r["r"] for r in df.select("i", avro_decoder(SCHEMA)("body").alias("r")).collect()}
    assert [i for i, r in found.items() if r is not None] == [len(broken)]
