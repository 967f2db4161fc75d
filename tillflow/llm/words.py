"""Words of a text as 64-bit hashes, computed for whole Arrow columns at once.

A word is a maximal run of bytes other than space and the control characters
0x09 to 0x0D; other Unicode spaces belong to words.  The hash of a word is a
polynomial of its bytes modulo 2**64 with an odd base, mixed afterwards.  Prefix
sums give it for every word of a text without a loop over words, and the same word
has the same hash in every task.  Two different words share a hash with a chance of
about one in 2**64 a pair.

Long words get a BLAKE2 hash instead: modulo a power of two, the polynomials of some
regular patterns of two letters (Thue-Morse words of 1024 bytes) agree for every odd base.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Odd multiplier of the polynomial, and bytes hashed in one go (their powers are kept).
_BASE = 0x9E3779B97F4A7C15
_SLICE = 1 << 15
# Longest word, in bytes, that is hashed by its polynomial.
_POLYNOMIAL = 64

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@functools.lru_cache(maxsize=1)
def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for up to ``n`` bytes."""
    return _powers(_BASE, n + 1), _powers(pow(_BASE, -1, 1 << 64), n + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def follow(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a sequence from the hash of its beginning and that of its next word."""
    return mix(left * np.uint64(0xD6E8FEB86659FD93) + right)


def _hash_slice(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words in ``data``, and where each word starts and ends."""
    power, inverse = _power_tables(max(_SLICE, 1 << (len(data) - 1).bit_length()) if len(data) else _SLICE)
    space = _SPACE[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts_inside = len(data) > 0 and not space[0]
    edges = np.concatenate(([0] if starts_inside else [], edge,
                            [len(data)] if len(data) and not space[-1] else [])).astype(np.int64)
    start, end = edges[0::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * inverse[start])
    for i in np.flatnonzero(end - start > _POLYNOMIAL):
        digest = hashlib.blake2b(data[start[i]:end[i]], digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes, start, end


def _slices(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive slices that cut no word; only a longer word makes a longer slice."""
    begin = 0
    while begin < len(data):
        end = min(begin + _SLICE, len(data))
        if end < len(data):
            spaces = np.flatnonzero(_SPACE[data[begin:end]])
            if len(spaces):
                end = begin + int(spaces[-1]) + 1
            else:
                while end < len(data) and not _SPACE[data[end]]:
                    end += 1
        yield begin, end
        begin = end


def binary_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string or binary array; a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = pa.large_binary()
    column = column.cast(kind) if column.type != kind else column
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return offsets, np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)


def text_slices(column: pa.Array, size: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """Whole texts of about ``size`` bytes at a time, with the number of the first.  What is
    computed for every word then needs little memory at once, however large the column is."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets, first = binary_parts(column)[0], 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, column.slice(first, last - first)
        first = last


def text_words(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of a column of texts, in order: hashes, where each begins and ends in the
    column's bytes, and the offsets at which each text's words begin (one more than texts).
    ``lower`` folds A to Z only."""
    offsets, data = binary_parts(column)
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    first, texts = 0, len(offsets) - 1
    while first < texts:
        # As many whole texts as fit a slice; a longer text is hashed slice by slice.
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _SLICE // 2, "right")) - 1)
        part = data[offsets[first]:offsets[last]]
        part = _LOWER[part] if lower else part
        if last == first + 1:
            for a, b in _slices(part):
                hashes, begin, end = _hash_slice(part[a:b])
                found.append((hashes, begin + (offsets[first] + a), end + (offsets[first] + a)))
        else:
            # A separator before each text but the first keeps their words apart.
            cuts = offsets[first + 1:last] - offsets[first]
            hashes, begin, end = _hash_slice(np.insert(part, cuts, 0x20))
            moved = np.searchsorted(cuts + np.arange(len(cuts)), begin) - offsets[first]
            found.append((hashes, begin - moved, end - moved))
        first = last
    hashes, begin, end = (np.concatenate(x) for x in zip(*found))
    return hashes, begin, end, np.searchsorted(begin, offsets)


def word_hashes(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column of texts, and the offsets of each text's words."""
    hashes, _, _, bounds = text_words(column, lower)
    return hashes, bounds
