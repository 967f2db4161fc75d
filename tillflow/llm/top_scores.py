"""Exact top-k search by inner product without random access to candidates.

A block of candidates keeps, for each dimension, the list of its values in order.  A
query reads its lists from the end that adds most, a stretch at a time.  What it has read
bounds each candidate's score from below and above; once no candidate outside the best k
can still reach them, reading stops and the few left get their final scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillflow.session import ship_package


class SortedLists:
    """The lists of one block of candidate vectors (rows by dimensions, integers)."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.order, axis=0)

    def best(self, query: np.ndarray, k: int, usable: np.ndarray) -> np.ndarray:
        """Rows that may be among the k highest scores of the ``usable`` ones, ties included."""
        n, dims = self.vectors.shape
        order = np.where(query > 0, self.order[::-1], self.order)
        gains = np.where(query > 0, self.values[::-1], self.values) * query
        worst = gains[-1]
        # Score if all values that are not read yet were the lowest of their lists.
        low = np.full(n, worst.sum())
        seen = np.zeros((n, dims), dtype=bool)
        left, read, stretch = np.flatnonzero(usable), 0, max(k, n // 16)
        while len(left) > k and read < n:
            upto = min(n, read + stretch)
            rows = order[read:upto]
            np.add.at(low, rows.ravel(), (gains[read:upto] - worst).ravel())
            seen[rows, np.arange(dims)] = True
            read, stretch = upto, stretch * 2
            # A value not read yet adds at most what the last one read does.
            slack = gains[read - 1] - worst
            high = low[left] + (~seen[left] @ slack if read < n else 0)
            left = left[high >= np.partition(low[left], -k)[-k]]
        return left


def top_scores(queries: DataFrame, candidates: DataFrame, k: int = 10, block_rows: int = 8192) -> DataFrame:
    """The k candidates with the highest inner product for each query.

    Both inputs have ``(vec_id long, vector array<long>)``.  Returns ``(query_id, rank,
    vec_id, score)``, ties going to the smaller id; all candidates if there are fewer than
    k.  A candidate with the query's own id is passed over.  Null vectors, those with a
    null component and null ids take no part; all vectors have one length.  A query that is
    repeated has one result.

    Candidates are dealt into blocks of about ``block_rows``, and queries, in blocks too,
    go to each of them; only k rows per query leave a block.
    """
    spark = queries.sparkSession
    ship_package(spark)
    whole = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    candidates, queries = candidates.filter(whole), queries.filter(whole).dropDuplicates(["vec_id"])
    blocks = max(1, -(-candidates.count() // block_rows))
    query_blocks = max(1, -(-queries.count() // block_rows))
    rows = candidates.select("vec_id", "vector", F.lit(False).alias("asks"),
                             F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).alias("block"),
                             F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))).alias("query_block"))
    asked = queries.select("vec_id", "vector", F.lit(True).alias("asks"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
                           F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(query_blocks)).alias("query_block"))

    def search(group: pa.Table) -> pa.Table:
        ids, asks = group["vec_id"].to_numpy(), group["asks"].to_numpy()
        vectors = group["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        out: list[tuple[np.ndarray, ...]] = []
        own = ids[~asks]
        if len(own):
            lists = SortedLists(vectors[~asks])
            for query_id, query in zip(ids[asks], vectors[asks]):
                left = lists.best(query, k, own != query_id)
                scores = lists.vectors[left] @ query
                first = np.lexsort((own[left], -scores))[:k]
                out.append((np.full(len(first), query_id), own[left][first], scores[first]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    best = rows.unionByName(asked).groupBy("block", "query_block").applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
