"""URL filters: glob rules over canonical URLs, all matched in one pass.

The rules are packed into the bits of 64-bit words and simulated together over each
URL with shifts and masks (a Shift-And automaton with wildcards), so the work for a
URL depends on its length and on the number of words, not on where rules match.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.words import binary_parts
from tillflow.session import ship_package

_ANY = np.ones(256, dtype=bool)
_NO_SLASH = _ANY.copy()
_NO_SLASH[ord("/")] = False


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    def globs(self) -> list[str]:
        return [f"{self.text}**", f"*.{self.text}**"]


class GlobSet:
    """Globs matched against whole strings.  ``*`` stands for any bytes but ``/``,
    ``**`` for any bytes, ``?`` for one byte other than ``/``.

    Each glob has one bit for its start and one for each byte it must see.  ``step``
    holds, per byte value, the bits that may be entered with it, and ``stay`` those
    that a wildcard lets survive it.
    """

    def __init__(self, globs: Sequence[str]) -> None:
        parsed = [re.findall(rb"\*\*|[\s\S]", g.encode()) for g in globs]
        bits = sum(1 + sum(t not in (b"*", b"**") for t in tokens) for tokens in parsed)
        words = max(1, -(-bits // 64))
        step = np.zeros((words * 64, 256), dtype=bool)
        stay = np.zeros((words * 64, 256), dtype=bool)
        start, final = np.zeros(words * 64, dtype=bool), np.zeros(words * 64, dtype=bool)
        self.glob_of_bit = np.full(words * 64, -1, dtype=np.int64)
        bit = -1
        for number, tokens in enumerate(parsed):
            bit += 1
            start[bit] = True
            for token in tokens:
                if token == b"**":
                    stay[bit] |= _ANY
                elif token == b"*":
                    stay[bit] |= _NO_SLASH
                else:
                    bit += 1
                    step[bit] = _NO_SLASH if token == b"?" else np.arange(256) == token[0]
            final[bit] = True
            self.glob_of_bit[bit] = number
        self.step, self.stay = _pack(step), _pack(stay)
        self.start, self.final = _pack(start[:, None])[:, 0], _pack(final[:, None])[:, 0]

    def first_match(self, column: pa.Array) -> np.ndarray:
        """For each string the number of the first glob that matches it, or -1."""
        offsets, data = binary_parts(column)
        length = np.diff(offsets)
        order = np.argsort(-length, kind="stable")
        begin, length = offsets[:-1][order], length[order]
        state = np.repeat(self.start[:, None], len(order), axis=1)
        running = len(order)
        for at in range(int(length[0]) if len(length) else 0):
            # Strings are sorted by length, so those not at their end come first.
            while length[running - 1] <= at:
                running -= 1
            byte, now = data[begin[:running] + at], state[:, :running]
            moved = now << np.uint64(1)
            moved[1:] |= now[:-1] >> np.uint64(63)
            state[:, :running] = (moved & self.step[:, byte]) | (now & self.stay[:, byte])
        ended = state & self.final[:, None]
        word = (ended != 0).argmax(axis=0)
        bits = ended[word, np.arange(len(order))]
        lowest = np.log2(np.maximum(bits & (~bits + np.uint64(1)), 1).astype(np.float64)).astype(np.int64)
        found = np.empty(len(order), dtype=np.int64)
        found[order] = np.where(bits != 0, self.glob_of_bit[word * 64 + lowest], -1)
        return found


def _pack(rows: np.ndarray) -> np.ndarray:
    """Bits by row -> (words, columns) of 64-bit values, lowest bit first."""
    grouped = rows.reshape(-1, 64, rows.shape[1]).astype(np.uint64)
    return np.bitwise_or.reduce(grouped << np.arange(64, dtype=np.uint64)[None, :, None], axis=1)


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A to Z lower-cased."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], id_col: str = "page_id",
               url_col: str = "url", default: str = "allow") -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    Returns ``(id_col, host, path, rule, verdict)``, one row per input row.  ``rule`` is
    null and ``verdict`` is ``default`` where no rule fits; so it is for a null URL or
    one without ``://``, whose host and path are empty.  Of two fitting rules of equal
    length the one with the longer host wins, then the one listed first.  Repeated rows
    are judged alike; other columns of the input are not read.
    """
    ship_package(pages.sparkSession)
    ranked = sorted(rules, key=lambda r: (-len(r.text), -len(r.host)))
    globs = GlobSet([g for r in ranked for g in r.globs()])

    @F.arrow_udf("int")
    def winner(canonical: pa.Array) -> pa.Array:
        found = globs.first_match(canonical)
        return pa.array(np.where(found >= 0, found // 2, -1).astype(np.int32))

    split = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"),
                         url_path(F.col(url_col)).alias("path"))
    judged = split.withColumn("_rule", winner(F.concat("host", "path")))
    names = F.array(*[F.lit(r.text) for r in ranked]) if ranked else F.array().cast("array<string>")
    verdicts = F.array(*[F.lit(r.verdict) for r in ranked]) if ranked else F.array().cast("array<string>")
    place = F.when(F.col("_rule") >= 0, F.col("_rule"))
    return judged.select(id_col, "host", "path", F.get(names, place).alias("rule"),
                         F.coalesce(F.get(verdicts, place), F.lit(default)).alias("verdict"))
