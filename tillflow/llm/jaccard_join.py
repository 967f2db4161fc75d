"""Exact Jaccard join of documents on word shingles, with signature trees.

Documents that could be similar are first brought together.  In an order from rare to
frequent shingles, two sets with the wanted similarity share one of their first few, so
each set is filed under those.  Sets that share a file, directly or through others, form
a cluster.  In a cluster, trees of signatures rule out most pairs: a node holds the
OR-combined token bitmap and the size range of its sets, and a pair of nodes is only
opened if some pair of their sets could overlap enough.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.components import connected_components
from tillflow.llm.corpus_counts import corpus_counts, into_blocks, look_up, pack, unpack
from tillflow.llm.spread import join_spread
from tillflow.llm.words import follow, mix, text_slices, word_hashes
from tillflow.session import new_work_dir, ship_package

_BITS = 2048
_LEAF, _FAN = 32, 4
# Shingles in one part of a cluster; larger clusters are compared part by part.
_PART_SHINGLES = 2_000_000


@dataclass(frozen=True)
class Similarity:
    """At least ``percent`` of the union of two sets of ``words``-word shingles is shared."""

    words: int = 5
    percent: int = 80

    def least_shared(self, sizes: np.ndarray | int) -> np.ndarray:
        """How much of a set of this size any similar set shares."""
        return -(-np.asarray(sizes) * self.percent // 100)

    def similar(self, shared: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (100 * shared >= self.percent * (left + right - shared)) & (shared > 0)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and the offsets of the texts' sets.  A text
    of fewer words has its whole sequence as one shingle, one without words has none."""
    parts, sizes = [np.zeros(0, np.uint64)], [0]
    for _, some in text_slices(texts):
        sets = _shingle_sets(some, words)
        parts.append(np.concatenate(sets))
        sizes += map(len, sets)
    return np.concatenate(parts), np.cumsum(sizes)


def _shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    hashes, bounds = word_hashes(texts)
    joined = hashes.copy()
    for k in range(1, min(words, len(hashes))):
        joined[:len(hashes) - k] = follow(joined[:len(hashes) - k], hashes[k:])
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= words:
            sets.append(np.unique(joined[a:b - words + 1]))
        else:
            sets.append(np.array([functools.reduce(follow, hashes[a:b, None])[0]] if b > a else [], np.uint64))
    return sets


class SignatureTree:
    """Sets in order of size, in leaves of up to _LEAF, with _FAN nodes under each node above.

    A level has, for each node, the OR of its sets' bitmaps, the least number of bits a
    set in it has, and the smallest and largest size."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.order = np.argsort([len(s) for s in sets], kind="stable")
        self.sets = [sets[i] for i in self.order]
        size = np.array([len(s) for s in self.sets])
        bitmaps = np.zeros((len(sets), _BITS), dtype=bool)
        for row, s in zip(bitmaps, self.sets):
            row[(s & np.uint64(_BITS - 1)).astype(np.int64)] = True
        level = (np.packbits(bitmaps, axis=1).view(np.uint64), bitmaps.sum(axis=1), size, size)
        self.levels, fan = [], _LEAF
        while not self.levels or len(level[2]) > 1:
            at = np.arange(0, len(level[2]), fan)
            level = (np.bitwise_or.reduceat(level[0], at), np.minimum.reduceat(level[1], at),
                     np.minimum.reduceat(level[2], at), np.maximum.reduceat(level[3], at))
            self.levels.append(level)
            fan = _FAN

    def leaf(self, number: int) -> np.ndarray:
        return np.arange(number * _LEAF, min((number + 1) * _LEAF, len(self.sets)))


def _may_link(a: tuple, b: tuple, i: np.ndarray, j: np.ndarray, want: Similarity) -> np.ndarray:
    """Whether nodes i of level a and j of level b may hold sets that are similar.  Each bit
    of a set that the other node lacks is at least one shingle that is not shared."""
    common = np.bitwise_count(a[0][i] & b[0][j]).sum(axis=1, dtype=np.int64)
    part = want.percent / (100 + want.percent)
    left = a[3][i] - np.maximum(a[1][i] - common, 0) >= part * (a[3][i] + b[2][j]) - 1e-6
    right = b[3][j] - np.maximum(b[1][j] - common, 0) >= part * (b[3][j] + a[2][i]) - 1e-6
    return left & right


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets of two leaves."""
    tokens = np.intersect1d(np.concatenate(left), np.concatenate(right))
    marks = []
    for side in (left, right):
        mark = np.zeros((len(side), len(tokens)), np.float32)
        for row, s in zip(mark, side):
            at = np.searchsorted(tokens, s)
            hit = at < len(tokens)
            row[at[hit][tokens[at[hit]] == s[hit]]] = 1
        marks.append(mark)
    return np.rint(marks[0] @ marks[1].T).astype(np.int64)


def tree_links(left: list[np.ndarray], right: list[np.ndarray] | None, want: Similarity) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a list, or of two lists taken together.

    Positions in ``right`` go on from those in ``left``.  Pairs that other links already
    connect are passed over, so a group of copies costs no more than its size.
    """
    a = SignatureTree(left)
    b = a if right is None else SignatureTree(right)
    names_a, names_b = a.order, b.order + (0 if right is None else len(left))
    parent = np.arange(len(left) + len(right or []))

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return int(x)

    depth = max(len(a.levels), len(b.levels)) - 1
    level = lambda tree, k: min(k, len(tree.levels) - 1)
    i, j, links = np.zeros(1, np.int64), np.zeros(1, np.int64), []
    for k in range(depth, -1, -1):
        keep = _may_link(a.levels[level(a, k)], b.levels[level(b, k)], i, j, want)
        i, j = i[keep], j[keep]
        if k:
            below_a, below_b = len(a.levels[level(a, k - 1)][2]), len(b.levels[level(b, k - 1)][2])
            fan_a = _FAN if level(a, k) == k else 1
            fan_b = _FAN if level(b, k) == k else 1
            down_a, down_b = np.divmod(np.arange(fan_a * fan_b), fan_b)
            i, j = (i[:, None] * fan_a + down_a).ravel(), (j[:, None] * fan_b + down_b).ravel()
            inside = (i < below_a) & (j < below_b) & ((i <= j) if right is None else True)
            i, j = i[inside], j[inside]
    # Leaves near each other in size first: they connect copies early.
    for x, y in sorted(zip(i.tolist(), j.tolist()), key=lambda p: abs(p[0] - p[1])):
        rows, columns = a.leaf(x), b.leaf(y)
        roots = {find(n) for n in names_a[rows]} | {find(n) for n in names_b[columns]}
        if len(roots) == 1:
            continue
        own, other = [a.sets[r] for r in rows], [b.sets[c] for c in columns]
        size, size_other = np.array([*map(len, own)])[:, None], np.array([*map(len, other)])[None, :]
        for r, c in np.argwhere(want.similar(_shared(own, other), size, size_other)):
            p, q = find(names_a[rows[r]]), find(names_b[columns[c]])
            if p != q:
                parent[max(p, q)] = min(p, q)
                links.append((int(names_a[rows[r]]), int(names_b[columns[c]])))
    return links


def _describe(docs: DataFrame, want: Similarity, blocks: int) -> DataFrame:
    """For each document the size and digest of its set and, if it may have a partner,
    the shingles it is filed under and the whole set."""

    def grams(rows: pa.Table) -> tuple[np.ndarray, None]:
        return shingle_sets(rows["text"], want.words)[0], None

    def describe(key: tuple[pa.Scalar], rows: pa.Table, answers: pa.Table) -> pa.Table:
        shingles, bounds = shingle_sets(rows["text"], want.words)
        spread = look_up(answers, shingles, 1)[0]
        digests, files, sets = [], [], []
        for a, b in zip(bounds[:-1], bounds[1:]):
            own, documents = shingles[a:b], spread[a:b]
            digests.append(int(mix(np.array([own.sum(dtype=np.uint64) + np.uint64(b - a)])).view(np.int64)[0]))
            first = b - a - int(want.least_shared(b - a)) + 1
            # Shingles of one document alone come first and match nothing.
            if b == a or (documents == 1).sum() >= first:
                files.append(None)
                sets.append(None)
            else:
                early = np.lexsort((own, documents))[:first]
                files.append(own[early][documents[early] > 1].view(np.int64))
                sets.append(pack(np.diff(own, prepend=np.uint64(0))))
        return pa.table({"id": rows["id"], "block": rows["block"],
                         "n": pa.array(np.diff(bounds), pa.int64()), "digest": pa.array(digests, pa.int64()),
                         "files": pa.array(files, pa.list_(pa.int64())), "shingles": pa.array(sets, pa.binary())})

    kind = dict(docs.dtypes)["id"]
    answers = corpus_counts(docs, grams, 1, blocks)
    return docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        describe, f"id {kind}, block int, n long, digest long, files array<long>, shingles binary")


def similar_documents(docs: DataFrame, want: Similarity = Similarity(), id_col: str = "doc_id",
                      text_col: str = "text", blocks: int | None = None) -> DataFrame:
    """Group documents that are connected by links between similar shingle sets.

    Returns one row per input row: ``(id_col, n_shingles, component_id)``, the latter the
    smallest id in the group.  Words are compared with A to Z lower-cased.  A null text or
    one without words has an empty set and is linked with nothing.  A null id counts as
    the largest.  Repeated rows share a group.  Other columns are not read.

    Every link counts: none is lost to sampling or a limit on candidates.  Shingles are
    compared by 64-bit hashes.  Documents with equal sets are compared once.
    """
    spark = docs.sparkSession
    ship_package(spark)
    blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    work = new_work_dir(spark, "jaccard_join")
    texts = into_blocks(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "id", blocks)
    _describe(texts, want, blocks).write.parquet(f"{work}/sets")
    sets = spark.read.parquet(f"{work}/sets")

    filed = sets.filter("files is not null").select("digest", F.explode("files").alias("file")).distinct()
    heads = filed.groupBy("file").agg(F.min("digest").alias("a"), F.count(F.lit(1)).alias("sets")).filter("sets > 1")
    clusters = connected_components(filed.join(heads, "file").select("a", F.col("digest").alias("b")))
    clusters.write.parquet(f"{work}/clusters")
    clusters = spark.read.parquet(f"{work}/clusters").withColumnRenamed("node", "digest")

    # One copy of each set, in parts that a task can hold; each pair of parts meets once.
    single = sets.filter("files is not null").groupBy("digest").agg(F.first("n").alias("n"), F.first("shingles").alias("shingles"))
    members = single.join(clusters, "digest").withColumn("deal", F.pmod(F.xxhash64("digest"), F.lit(blocks)))
    parts = sets.filter("files is not null").select("digest", "n").distinct().join(clusters, "digest") \
        .groupBy("component").agg(F.ceil(F.sum("n") / _PART_SHINGLES).cast("int").alias("parts"))
    # Not joined by component alone: its parts would then stay together in one task.
    dealt = join_spread(members, parts, "component", "deal").withColumn("part", F.pmod(F.xxhash64("digest"), F.col("parts")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
        .select("component", "digest", "n", "shingles", "part",
                F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))

    def link(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        low, high = key[1].as_py(), key[2].as_py()
        sides: tuple[list, list] = ([], [])
        for r in rows.to_pylist():
            own = np.cumsum(unpack(r["shingles"], r["n"]), dtype=np.uint64)
            sides[r["part"] != low].append((r["digest"], own))
        names = [d for side in sides for d, _ in side]
        left, right = ([s for _, s in side] for side in sides)
        found = [] if not left or (low != high and not right) else \
            tree_links(left, None if low == high else right, want)
        return pa.table({"a": pa.array([names[x] for x, _ in found], pa.int64()),
                         "b": pa.array([names[y] for _, y in found], pa.int64())})

    links = dealt.groupBy("component", "low", "high").applyInArrow(link, "a long, b long")
    groups = connected_components(links).select(F.col("node").alias("digest"), F.col("component").alias("group"))
    small = join_spread(sets.select("id", "block", "n", "digest"), groups, "digest") \
        .withColumn("group", F.coalesce("group", "digest"))
    lowest = small.filter("n > 0").groupBy("group").agg(F.min("id").alias("lowest"))
    return join_spread(small, lowest, "group").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce(F.when(F.col("n") > 0, F.col("lowest")), F.col("id")).alias("component_id"))
