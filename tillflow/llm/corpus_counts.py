"""Counts over a whole corpus, delivered to the blocks of documents that ask for them.

A block sends the distinct keys of its documents to the owners of key ranges; an owner
adds up the counts of all blocks and answers each with the totals of its own keys.  Keys
and counts travel as compressed arrays, so no row per key is ever made, and a key that
is in every document reaches its owner once from each block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.held import release_held

# Leading bits of a 64-bit key that are told apart.
KEY_BITS = 50

# Keys that are looked up in one go.
_LOOKED_UP = 1 << 18

Grams = Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None]]
Tally = Callable[[np.ndarray, np.ndarray], list[int]]


def pack(values: np.ndarray) -> bytes:
    """Compress 64-bit values with equal bytes of all values side by side."""
    planes = np.ascontiguousarray(values.astype(np.uint64).reshape(-1, 1).view(np.uint8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, decompressed_size=8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.uint64)[:, 0]


def _totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sums of their columns of counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[:, order], first, axis=1) if len(first) else counts


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and how often each occurs; ``keys`` are sorted in place."""
    keys.sort()
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.diff(first, append=len(keys)).astype(np.uint64)[None, :]


def _asked(keys: np.ndarray) -> np.ndarray:
    """The distinct short keys of a block in order, found without counts or positions."""
    keys = short_keys(keys)
    keys.sort()
    new = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:])
    return keys[new]


def short_keys(keys: np.ndarray) -> np.ndarray:
    return keys >> np.uint64(64 - KEY_BITS)


def into_blocks(docs: DataFrame, id_col: str, blocks: int) -> DataFrame:
    """Add ``block``: rows are dealt by id and text, so no source fills a block."""
    return docs.withColumn("block", F.pmod(F.xxhash64(id_col, "text"), F.lit(blocks)).cast("int"))


def corpus_counts(docs: DataFrame, grams: Grams, columns: int, owners: int,
                  tally: Tally | None = None) -> DataFrame:
    """Totals of all keys: rows ``(block, owner, n, totals, tally)`` for ``look_up``.

    ``docs`` has a column ``block``; ``grams`` turns the rows of a block into keys
    (64-bit, repeats allowed) and their counts (``columns`` by keys; None: one each).  ``tally`` sums up an
    owner's distinct keys and their totals; one row of each owner has the result.
    """

    def ask(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        release_held()
        keys, counts = grams(rows)
        keys = short_keys(keys)
        keys, counts = _distinct(keys) if counts is None else _totals(keys, counts)
        owner = (keys * np.uint64(owners) >> np.uint64(KEY_BITS)).astype(np.int64)
        bounds = np.flatnonzero(np.diff(owner, prepend=-1, append=owners))
        parts = list(zip(bounds[:-1], bounds[1:]))
        return pa.table({
            "block": pa.array([key[0].as_py()] * len(parts), pa.int32()),
            "owner": pa.array([int(owner[a]) for a, _ in parts], pa.int32()),
            "n": pa.array([int(b - a) for a, b in parts], pa.int32()),
            "keys": pa.array([pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in parts], pa.binary()),
            "counts": pa.array([pack(counts[:, a:b].ravel()) for a, b in parts], pa.binary())})

    def answer(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        sizes = rows["n"].to_pylist()
        asked = [np.cumsum(unpack(k.as_py(), n), dtype=np.uint64) for k, n in zip(rows["keys"], sizes)]
        told = [unpack(c.as_py(), n * columns).reshape(columns, n) for c, n in zip(rows["counts"], sizes)]
        keys, totals = _totals(np.concatenate(asked), np.concatenate(told, axis=1))
        found = [pack(totals[:, np.searchsorted(keys, a)].ravel()) for a in asked]
        summed = [tally(keys, totals.astype(np.int64)) if tally else None] + [None] * (len(sizes) - 1)
        return pa.table({"block": rows["block"], "owner": rows["owner"], "n": rows["n"],
                         "totals": pa.array(found, pa.binary()), "tally": pa.array(summed, pa.list_(pa.int64()))})

    asked = docs.groupBy("block").applyInArrow(ask, "block int, owner int, n int, keys binary, counts binary")
    return asked.groupBy("owner").applyInArrow(
        answer, "block int, owner int, n int, totals binary, tally array<long>")


def look_up(answers: pa.Table, keys: np.ndarray, columns: int) -> np.ndarray:
    """Totals (columns by keys) of keys that the block has asked for."""
    parts = answers.sort_by("owner").to_pylist()
    if not parts:
        return np.zeros((columns, len(keys)), np.int64)
    totals = np.concatenate([unpack(p["totals"], p["n"] * columns).reshape(columns, -1) for p in parts], axis=1)
    asked = _asked(keys)
    if len(asked) != totals.shape[1]:
        raise ValueError("a block looks up other keys than it asked for")
    found = np.empty((columns, len(keys)), np.int64)
    for at in range(0, len(keys), _LOOKED_UP):
        found[:, at:at + _LOOKED_UP] = totals[:, np.searchsorted(asked, short_keys(keys[at:at + _LOOKED_UP]))]
    return found
