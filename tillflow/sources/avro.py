"""Avro's binary encoding of flat records, as column expressions.

A record is its fields' values one after the other: text as its length in bytes and UTF-8,
whole numbers as variable-length zigzag integers, doubles as eight bytes, the lowest first.
Fields have one of the types string, int, long and double and are never null.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_ARROW = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "double": pa.float64()}


def _varints(numbers: np.ndarray) -> pa.Array:
    """Longs as zigzag integers: seven bits a byte, the lowest first, the top bit set on all but
    the last byte."""
    zigzag = (numbers << 1 ^ numbers >> 63).view(np.uint64)
    bits = zigzag[:, None] >> (7 * np.arange(10, dtype=np.uint64))
    used = np.maximum(np.count_nonzero(bits, axis=1), 1)
    place = np.arange(10)
    data = (bits.astype(np.uint8) & 127) | np.where(place < used[:, None] - 1, 128, 0).astype(np.uint8)
    bounds = np.append(0, np.cumsum(used)).astype(np.int64)
    data = np.ascontiguousarray(data[place < used[:, None]])
    return pa.Array.from_buffers(pa.large_binary(), len(numbers), [None, pa.py_buffer(bounds), pa.py_buffer(data)])


def encode_records(rows: pa.StructArray) -> pa.Array:
    """Encode a column of structs, none of whose fields is null, at once."""
    parts: list[pa.Array] = []
    for column in rows.flatten():
        if column.null_count:
            raise ValueError("a field of a record is null")
        if pa.types.is_floating(column.type):
            numbers = np.ascontiguousarray(column.to_numpy(), "<f8")
            fixed = pa.Array.from_buffers(pa.binary(8), len(numbers), [None, pa.py_buffer(numbers)])
            parts.append(fixed.cast(pa.large_binary()))
        elif pa.types.is_integer(column.type):
            parts.append(_varints(column.to_numpy().astype(np.int64)))
        else:
            text = column.cast(pa.large_binary())
            parts += [_varints(pc.binary_length(text).to_numpy().astype(np.int64)), text]
    return pc.binary_join_element_wise(*parts, pa.scalar(b"", pa.large_binary())).cast(pa.binary())


def encode_avro(*fields: Column | str) -> Column:
    """The record of these columns as binary.  They must not be null."""
    @F.arrow_udf("binary")
    def encode(rows: pa.Array) -> pa.Array:
        return encode_records(rows)
    return encode(F.struct(*fields))


def _read_varints(data: np.ndarray, at: np.ndarray, end: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Integers at the positions ``at`` and the positions after them; rows that run beyond their
    ``end`` are marked in ``good``."""
    value, more, shift = np.zeros(len(at), np.uint64), good.copy(), 0
    at = at.copy()
    while more.any():
        good &= ~(more & ((at >= end) | (shift > 63)))
        more &= good
        byte = data[np.where(more, at, 0)].astype(np.uint64)
        value |= np.where(more, (byte & np.uint64(127)) << np.uint64(min(shift, 63)), np.uint64(0))
        at += more
        more &= byte > 127
        shift += 7
    return (value >> np.uint64(1)).view(np.int64) ^ -(value & np.uint64(1)).view(np.int64), at


def decode_records(bodies: pa.Array, schema: StructType) -> pa.StructArray:
    """Decode a column of records at once; a null, cut-off or overlong one gives null."""
    bodies = bodies.fill_null(b"").cast(pa.large_binary())
    offsets = np.frombuffer(bodies.buffers()[1], np.int64)[bodies.offset:bodies.offset + len(bodies) + 1]
    data = np.frombuffer(bodies.buffers()[2] or b"", np.uint8)
    data = np.append(data, np.zeros(8, np.uint8))  # so that reads at a row's end stay inside
    at, end, good = offsets[:-1].copy(), offsets[1:], np.ones(len(bodies), bool)
    columns: list[pa.Array] = []
    for field in schema.fields:
        kind = field.dataType.simpleString()
        if kind == "double":
            good &= end - at >= 8
            found = data[np.where(good, at, 0)[:, None] + np.arange(8)].copy().view("<f8")[:, 0]
            columns.append(pa.array(found))
            at = at + 8 * good
            continue
        number, at = _read_varints(data, at, end, good)
        if kind == "string":
            good &= (number >= 0) & (number <= end - at)
            start, at = at, np.where(good, at + number, at)
            # Texts and what lies between them, as one array over the same bytes.
            bounds = np.append(np.column_stack((start, at)).ravel(), at[-1:] if len(at) else 0)
            pieces = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
            columns.append(pieces.take(pa.array(np.arange(len(at)) * 2)))
        else:
            if kind == "int":
                good &= number == number.astype(np.int32)
            columns.append(pa.array(number).cast(_ARROW[kind], safe=False))
    good &= at == end
    columns = [_texts(c, good) if c.type == pa.large_binary() else c for c in columns]
    return pa.StructArray.from_arrays(columns, [f.name for f in schema.fields], mask=pa.array(~good))


def _texts(column: pa.Array, good: np.ndarray) -> pa.Array:
    """UTF-8 bytes as text; rows that hold something else are marked in ``good``."""
    column = pc.if_else(pa.array(good), column, pa.scalar(None, column.type))
    try:
        return column.cast(pa.string())
    except pa.ArrowInvalid:
        found = column.to_pylist()
        for i, data in enumerate(found):
            try:
                found[i] = data and data.decode()
            except UnicodeDecodeError:
                found[i], good[i] = None, False
        return pa.array([x if x != b"" else "" for x in found], pa.string())


def avro_decoder(schema: str) -> Callable[[Column], Column]:
    """A function from a binary column to a struct with the fields of ``schema`` (DDL); what is no
    such record gives null."""
    fields = StructType.fromDDL(schema)

    @F.arrow_udf(fields)
    def decode(bodies: pa.Array) -> pa.Array:
        return decode_records(bodies, fields)
    return decode
