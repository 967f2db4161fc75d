"""Exact deduplication by an exchange of compressed fingerprints.

Blocks of documents send the sorted 64-bit fingerprints of their texts, Golomb-coded,
to the owners of fingerprint ranges.  An owner answers each block with a bitmap of the
fingerprints it has seen more than once.  Only the texts so marked are shuffled, and
grouping them by their bytes decides what is equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.held import release_held
from tillflow.llm.spread import join_spread
from tillflow.session import new_work_dir, ship_package

_MESSAGE = "block int, owner int, n int, low long, shift int, low_bits binary, high_bits binary"
_ANSWER = "block int, owner int, n int, repeated binary"


def one_space(text: Column) -> Column:
    """The text with each run of spaces, tabs and line ends as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def golomb_encode(values: np.ndarray) -> tuple[int, int, bytes, bytes]:
    """Code sorted distinct unsigned 64-bit values as (first value, shift, remainders,
    quotients): gaps are divided by a power of two near their mean; the remainders take
    ``shift`` bits each and the quotients are unary."""
    gaps = np.diff(values)
    if not len(gaps):
        return int(values[0].astype(np.int64)), 0, b"", b""
    mean = max(1, int(gaps.astype(np.float64).mean()))
    shift = min(mean.bit_length() - 1, 62)
    low = gaps & np.uint64((1 << shift) - 1)
    bits = (low[:, None] >> np.arange(shift, dtype=np.uint64)) & np.uint64(1)
    # A quotient q is q zeros and a one, so ones stand at the running sum of q + 1.
    ends = np.cumsum((gaps >> np.uint64(shift)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1, dtype=np.uint8)
    unary[ends] = 1
    return (int(values[0].astype(np.int64)), shift, np.packbits(bits.astype(np.uint8)).tobytes(),
            np.packbits(unary).tobytes())


def golomb_decode(n: int, first: int, shift: int, low_bits: bytes, high_bits: bytes) -> np.ndarray:
    """The ``n`` values that ``golomb_encode`` was given."""
    values = np.empty(n, dtype=np.uint64)
    values[0] = np.int64(first).astype(np.uint64)
    if n > 1:
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(high_bits, np.uint8)))[:n - 1]
        quotients = np.diff(ones, prepend=-1).astype(np.uint64) - np.uint64(1)
        bits = np.unpackbits(np.frombuffer(low_bits, np.uint8), count=(n - 1) * shift)
        weights = np.uint64(1) << np.arange(shift, dtype=np.uint64)
        low = (bits.reshape(n - 1, shift) * weights).sum(axis=1, dtype=np.uint64)
        np.cumsum((quotients << np.uint64(shift)) + low, out=values[1:])
        values[1:] += values[0]
    return values


def _owner_of(values: np.ndarray, owners: int) -> np.ndarray:
    """Owners hold equal ranges of the fingerprints."""
    return ((values >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)


def repeated_fingerprints(prints: DataFrame, owners: int) -> DataFrame:
    """Rows ``(block, print)`` of the fingerprints that occur more than once.

    ``prints`` has one row ``(block int, print long)`` per document.  A block sends each
    of its fingerprints once, however often it has it, so an owner gets at most one copy
    from each block; those that repeat inside their block are known there already.
    """

    def send(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        release_held()
        values = np.unique(rows["print"].to_numpy().view(np.uint64))
        owner, out = _owner_of(values, owners), []
        bounds = np.flatnonzero(np.diff(owner, prepend=-1, append=owners))
        for a, b in zip(bounds[:-1], bounds[1:]):
            coded = golomb_encode(values[a:b])
            out.append((key[0].as_py(), int(owner[a]), int(b - a), *coded))
        names = ["block", "owner", "n", "low", "shift", "low_bits", "high_bits"]
        kinds = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary()]
        return pa.table({k: pa.array(v, t) for k, v, t in zip(names, zip(*out), kinds)})

    def answer(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        sent = [golomb_decode(r["n"], r["low"], r["shift"], r["low_bits"], r["high_bits"])
                for r in rows.to_pylist()]
        values, counts = np.unique(np.concatenate(sent), return_counts=True)
        shared = values[counts > 1]
        maps = [np.packbits(np.isin(v, shared, assume_unique=True)).tobytes() for v in sent]
        return pa.table({"block": rows["block"], "owner": rows["owner"], "n": rows["n"],
                         "repeated": pa.array(maps, pa.binary())})

    def mark(key: tuple[pa.Scalar], rows: pa.Table, answers: pa.Table) -> pa.Table:
        values, counts = np.unique(rows["print"].to_numpy().view(np.uint64), return_counts=True)
        bits = [np.unpackbits(np.frombuffer(r["repeated"], np.uint8), count=r["n"])
                for r in answers.sort_by("owner").to_pylist()]
        found = values[(np.concatenate(bits) == 1) | (counts > 1)].view(np.int64)
        return pa.table({"block": pa.array(np.full(len(found), key[0].as_py()), pa.int32()),
                         "print": pa.array(found, pa.int64())})

    messages = prints.groupBy("block").applyInArrow(send, _MESSAGE)
    answers = messages.groupBy("owner").applyInArrow(answer, _ANSWER)
    return prints.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        mark, "block int, print long")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     blocks: int | None = None) -> DataFrame:
    """Group documents whose texts are equal up to the amount of white space.

    Returns one row per input row: ``(id_col, keep_id, group_size, kept, text_sha256)``.
    Of equal texts the row with the smallest id stays; a null id counts as the largest.
    Of repeated rows with that id one stays.  A null text equals an empty one.  Other
    columns are not read.  ``blocks`` defaults to the session's shuffle partitions; raise
    both with the data, since a block's fingerprints are held in one task.

    A group of copies sends at most one fingerprint and one partial count from each
    task, so its size does not matter to any single task.
    """
    spark = docs.sparkSession
    ship_package(spark)
    blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    work = new_work_dir(spark, "exact_dedup")

    # One pass over the texts writes what all later steps but the last check need.
    digest = F.sha2(one_space(F.col(text_col)), 256)
    rows = docs.select(F.col(id_col).alias("id"), digest.alias("digest"))
    rows = rows.withColumn("print", F.xxhash64("digest"))
    # The block of a row follows from its own id and a number within its task, so that
    # neither one source nor one group of copies fills a block.
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    rows.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")) \
        .write.parquet(f"{work}/prints")
    prints = spark.read.parquet(f"{work}/prints")

    repeated_fingerprints(prints.select("block", "print"), blocks).write.parquet(f"{work}/repeated")
    repeated = spark.read.parquet(f"{work}/repeated")
    suspects = prints.join(repeated, ["block", "print"])

    # Equal bytes make a group; its digest then names it.
    texts = docs.select(F.col(id_col).alias("id"), one_space(F.col(text_col)).alias("text"))
    suspect_ids = suspects.select("id").distinct()
    known = texts.join(suspect_ids.hint("shuffle_hash"), texts["id"].eqNullSafe(suspect_ids["id"]), "left_semi")
    equal = known.groupBy("text").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1") \
        .select(F.sha2("text", 256).alias("digest"))

    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row"))
    groups = suspects.groupBy("digest").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size")) \
        .join(equal, "digest")
    found = join_spread(prints, groups, "digest")
    return found.select(
        F.col("id").alias(id_col),
        F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("first").isNull() | (F.col("first.row") == F.col("row"))).alias("kept"),
        F.col("digest").alias("text_sha256"))
