"""How the sources of a language differ in the words they use.

Every (language, source) group has one count for each term of its language.  The terms lie
in blocks, and over each block every group has a segment tree of its counts.  Trees are
hash-consed: equal stretches of counts are one node, whichever groups or places they come
from.  The distance of two groups is found by walking both trees together; a pair of nodes
that comes up several times in a walk is followed once and counted as often as it came up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.session import new_work_dir, ship_package

# Shares are counted in billionths, after ``SMOOTHING`` more occurrences of each term.
SCALE = 1_000_000_000
SMOOTHING = 5
# Terms a segment tree spans, groups compared in one task, and terms a task counts at a time.
_BLOCK_BITS = 12
_TILE = 256
_COUNTED = 400_000

# Letters in lower case; other ASCII characters part terms and become spaces.
_FOLD = bytes(c | 0x20 if 0x41 <= c <= 0x5A else c if c >= 0x80 or 0x61 <= c <= 0x7A else 0x20 for c in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of (lang, source, term): occurrences and documents.  Each group also
    gets a row without a term."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def result() -> Iterator[pa.RecordBatch]:
        for (lang, source), (times, docs) in found.items():
            n = len(times) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n), pa.array([source] * n),
                 pa.array([None, *times], pa.binary()).cast(pa.string()), pa.array([0, *times.values()], pa.int64()),
                 pa.array([0, *map(docs.__getitem__, times)], pa.int64())],
                ["lang", "source", "term", "times", "docs"])

    for batch in batches:
        texts = batch["text"].cast(pa.binary())
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts):
            times, docs = found.setdefault((lang, source), (Counter(), Counter()))
            terms = text.as_py().translate(_FOLD).split()
            times.update(terms)
            docs.update(set(terms))
        if sum(len(times) for times, _ in found.values()) > _COUNTED:
            yield from result()
            found = {}
    yield from result()


def share(times: np.ndarray, total: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * (times + SMOOTHING) / (total + SMOOTHING * terms)), exactly.

    The scale is applied in two steps, so 64 bits last up to 10**14 occurrences."""
    whole = total + SMOOTHING * terms
    step = 32_000
    first, rest = np.divmod((times + SMOOTHING) * (SCALE // step), whole)
    return 1 + first * step + rest * step // whole


def _share(times: str, total: str, terms: str) -> Column:
    return F.expr(f"1 + (cast({SCALE} as decimal(10,0)) * cast({times} + {SMOOTHING} as decimal(20,0))) "
                  f"div cast({total} + {SMOOTHING} * {terms} as decimal(20,0))")


class SharedTrees:
    """Segment trees over the rows of a matrix of counts, with equal subtrees shared."""

    def __init__(self, counts: np.ndarray):
        wide = 1 << max(0, counts.shape[1] - 1).bit_length()
        padded = np.full((len(counts), wide), -1, np.int64)  # -1: no term, which costs nothing
        padded[:, :counts.shape[1]] = counts
        self.leaves, nodes = np.unique(padded, return_inverse=True)
        nodes, known = nodes.reshape(padded.shape), len(self.leaves)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        while nodes.shape[1] > 1:
            pairs, inner = np.unique(nodes[:, 0::2] * known + nodes[:, 1::2], return_inverse=True)
            self.levels.append((pairs // known, pairs % known))
            nodes, known = inner.reshape(len(counts), -1), len(pairs)
        self.roots = nodes[:, 0]

    def distances(self, a: np.ndarray, b: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
        """Sums of the differences in share between rows ``a`` and ``b`` of the matrix."""
        pair, left, right = np.arange(len(a)), self.roots[a], self.roots[b]
        times = np.ones(len(a), np.int64)
        for first, second in reversed(self.levels):
            left, right = (np.concatenate((first[x], second[x])) for x in (left, right))
            pair, times = np.tile(pair, 2), np.tile(times, 2)
            width = max(int(left.max()), int(right.max())) + 1
            known, same = np.unique((pair * width + left) * width + right, return_inverse=True)
            times = np.bincount(same, times, len(known)).astype(np.int64)
            pair, left, right = known // width // width, known // width % width, known % width
        x, y = self.leaves[left], self.leaves[right]
        price = np.abs(share(x, totals[a[pair]], terms) - share(y, totals[b[pair]], terms))
        return np.bincount(pair, np.where(x < 0, 0, price * times), len(a)).astype(np.int64)


def _block_distances(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Distances over one block of terms between the groups of two tiles of one language."""
    _, _, low, high = (k.as_py() for k in key)
    rows = rows.sort_by("source")
    source, tile = rows["source"].to_pylist(), rows["tile"].to_numpy()
    totals, terms = rows["total"].to_numpy(), int(rows["terms"][0].as_py())
    counts = np.zeros((len(source), rows["width"][0].as_py()), np.int64)
    for i, found in enumerate(rows["found"].to_pylist()):
        for cell in found or []:
            counts[i, cell["at"]] = cell["times"]
    trees, out = SharedTrees(counts), []
    for i in np.flatnonzero(tile == low):
        others = np.flatnonzero(tile == high)
        others = others[others > i] if low == high else others
        if len(others):
            found = trees.distances(np.full(len(others), i), others, totals, terms) if terms else [0] * len(others)
            out += [(source[i], source[j], int(d)) for j, d in zip(others, found)]
    both = out + [(b, a, d) for a, b, d in out]
    columns = list(zip(*both)) or [(), (), ()]
    return pa.table({"lang": pa.array([key[0].as_py()] * len(both), pa.string()),
                     **{n: pa.array(c, t) for n, c, t in zip(
                         ("source", "item", "value"), columns, (pa.string(), pa.string(), pa.int64()))}})


def audit_sources(docs: DataFrame, min_docs: int = 30, most_terms: int = 50) -> DataFrame:
    """Compare the word use of the sources within each language.

    ``docs`` has ``lang``, ``source`` and ``text``; nulls count as ''.  A term is a run of
    letters and non-ASCII characters, with A to Z in lower case, that occurs in at least
    ``min_docs`` of its language's documents.  Shares of terms are whole billionths (see
    ``share``).  Returns ``(lang, source, part, item, value, rank)``:

    - part ``pair``: for every other source of the language, the sum over all terms of the
      differences in share, largest first (0 where the language keeps no term);
    - part ``term``: the ``most_terms`` terms that the source uses most above the language's
      own share, with that surplus.

    Ties go to the smaller item in UTF-8.  Repeated rows count as documents of their own.
    Terms and groups may be many: counts are summed up in tasks first, and a task compares at
    most two tiles of groups over one block of terms.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = new_work_dir(spark, "source_audit")
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    texts.mapInArrow(_count_terms, "lang string, source string, term string, times long, docs long") \
        .groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs")) \
        .write.parquet(f"{work}/counts")
    counts = spark.read.parquet(f"{work}/counts")

    # Terms of like frequency lie side by side, where equal counts are most common.
    order = ["lang", F.desc("lang_times"), "term"]
    counts.filter("term IS NOT NULL").groupBy("lang", "term") \
        .agg(F.sum("docs").alias("docs"), F.sum("times").alias("lang_times")).filter(F.col("docs") >= min_docs) \
        .repartitionByRange(*order).sortWithinPartitions(*order) \
        .select("lang", "term", "lang_times", F.monotonically_increasing_id().alias("place")) \
        .write.parquet(f"{work}/terms")
    terms = spark.read.parquet(f"{work}/terms").withColumn("block", F.shiftright("place", _BLOCK_BITS))
    counts.join(terms, ["lang", "term"]).select("lang", "source", "term", "times", "lang_times", "block", "place") \
        .write.parquet(f"{work}/kept")
    kept = spark.read.parquet(f"{work}/kept")

    langs = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_times").alias("lang_total"))
    groups = counts.select("lang", "source").distinct() \
        .join(kept.groupBy("lang", "source").agg(F.sum("times").alias("total")), ["lang", "source"], "left") \
        .join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
    groups.write.parquet(f"{work}/groups")
    groups = spark.read.parquet(f"{work}/groups")

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = _pairs(groups, terms, kept).withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(best))
    surplus = _share("times", "total", "terms") - _share("lang_times", "lang_total", "terms")
    favoured = kept.join(groups, ["lang", "source"]) \
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), surplus.alias("value")) \
        .filter("value > 0").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.select(*columns).union(favoured.select(*columns))


def _pairs(groups: DataFrame, terms: DataFrame, kept: DataFrame) -> DataFrame:
    """The distance of every two sources of a language: (lang, source, item, value)."""
    blocks = terms.groupBy("lang", "block").agg(
        F.min("place").alias("first"), (F.max("place") - F.min("place") + 1).alias("width"))
    found = kept.join(blocks, ["lang", "block"]).groupBy("lang", "source", "block").agg(F.collect_list(F.struct(
        (F.col("place") - F.col("first")).cast("int").alias("at"), "times")).alias("found"))
    tiles = groups.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / _TILE).cast("int").alias("tiles"))
    trees = groups.join(tiles, "lang").withColumn("tile", F.pmod(F.xxhash64("source"), F.col("tiles")).cast("int")) \
        .join(blocks.select("lang", "block", F.col("width").cast("int")), "lang", "left") \
        .join(found, ["lang", "source", "block"], "left") \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))) \
        .select("lang", "source", F.coalesce("block", F.lit(-1)).alias("block"), "total", "terms", "tile", "found",
                F.coalesce("width", F.lit(1)).alias("width"), F.least("tile", "other").alias("low"),
                F.greatest("tile", "other").alias("high"))
    return trees.groupBy("lang", "block", "low", "high") \
        .applyInArrow(_block_distances, "lang string, source string, item string, value long") \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
