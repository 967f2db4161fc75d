"""Which beginnings conversations share, and what keeping them once would save.

Conversations form a tree of turns: a node stands for a sequence of first turns, and its
conversations are those that begin with it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.contraction import subtree_totals
from tillflow.llm.spread import join_spread
from tillflow.operators.scan import Running, assign_chunks, cluster_keys, running
from tillflow.session import new_work_dir, ship_package

PREFIX = ["depth", "hash_a", "hash_b"]
# Conversations whose ids are gathered in one text.
_IDS_BITS = 8


def numbered_turns(turns: DataFrame, columns: list[str], ties: list[str]) -> tuple[DataFrame, list[Column], object]:
    """Add ``depth``, the place of each turn in its conversation from 1, also where one
    conversation holds a large share of all turns.  Turns come by ``turn``, null first, and
    those of one number by ``ties``.  Also returns the order and the cuts of long
    conversations for further running aggregates."""
    rows = turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", *columns)
    cut, cuts = assign_chunks(rows, ["conv_id"], F.col("turn").cast("long"))
    order = [F.col("turn"), *[F.col(t) for t in ties]]
    dealt = cut.repartition(*cluster_keys(["conv_id"], cuts))
    return running(dealt, ["conv_id"], order, [Running("depth", "count", F.lit(1))], cuts), order, cuts


def _visits(turns: DataFrame) -> DataFrame:
    """One row per turn with the hash of all turns up to it.

    The hash is the exclusive or of two 64-bit hashes of each turn with its place, so it is a
    running aggregate, and taking the last turn away again gives the parent's hash.
    """
    said = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    turns = turns.select("conv_id", "turn", F.xxhash64(F.lit(1), *said).alias("a"), F.xxhash64(F.lit(2), *said).alias("b"),
                         F.regexp_count(said[1], F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    rows, order, cuts = numbered_turns(turns, ["a", "b", "words"], ["a", "b"])
    rows = rows.withColumn("own_a", F.xxhash64("depth", "a")).withColumn("own_b", F.xxhash64("b", "depth"))
    hashed = running(rows, ["conv_id"], order, [Running("hash_a", "xor", F.col("own_a")),
                                                Running("hash_b", "xor", F.col("own_b"))], cuts)
    return hashed.select("conv_id", *PREFIX, F.col("hash_a").bitwiseXOR(F.col("own_a")).alias("up_a"),
                         F.col("hash_b").bitwiseXOR(F.col("own_b")).alias("up_b"), "words")


def _digest_of_ids(ended: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in order and joined by
    commas.  The ids are gathered in short texts, which one pass hashes in turn."""
    texts = ended.groupBy(*PREFIX, F.shiftright("conv_id", _IDS_BITS).alias("part")) \
        .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{**dict(zip(PREFIX, node)), "ends_sha256": digest.hexdigest()}])
        for batch in batches:
            for *key, ids in zip(*[batch[c].to_pylist() for c in [*PREFIX, "ids"]]):
                if key != node:
                    if node:
                        yield done()
                    node, digest = key, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(ids.encode())
        if node:
            yield done()

    return texts.repartition(*PREFIX).sortWithinPartitions(*PREFIX, "part").select(*PREFIX, "ids") \
        .mapInArrow(digests, "depth long, hash_a long, hash_b long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of all distinct beginnings of conversations.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``; ``conversations``
    names further ``conv_id``s, which have no turns.  Turns come by number, null first; a null
    role or text is empty, and turns without a conversation are left out.  Turns of one number
    are put in an order that depends on what they say.

    Returns one row per node, the root with depth 0 included:

    - ``conv_id``: the smallest conversation that begins with the node's turns; with
      ``depth``, the number of these turns, it names the node
    - ``parent_conv_id``: the parent's ``conv_id``, null for the root
    - ``n_convs``, ``n_children``, ``n_leaves``: conversations that begin so, nodes one turn
      longer, and childless nodes in the subtree (the node included)
    - ``saved_tokens``: words saved in the subtree by keeping each node's last turn once
    - ``ends_sha256``: SHA-256 of the ids of the conversations that end here, in order

    Without conversations there is no node.  A conversation of any length and a beginning
    that most conversations share are spread over tasks.
    """
    spark = turns.sparkSession
    ship_package(spark)
    work = new_work_dir(spark, "conversation_trie")
    ids = turns.select("conv_id")
    ids = ids if conversations is None else ids.union(conversations.select("conv_id"))
    none = F.lit(0).cast("long")
    roots = ids.filter("conv_id IS NOT NULL").distinct().select(
        "conv_id", *[none.alias(c) for c in [*PREFIX, "up_a", "up_b", "words"]])
    _visits(turns).union(roots).write.parquet(f"{work}/visits")
    visits = spark.read.parquet(f"{work}/visits")

    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    visits.groupBy(*PREFIX, "up_a", "up_b").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words")) \
        .withColumn("node", F.monotonically_increasing_id()) \
        .withColumn("block", F.pmod(F.col("node"), F.lit(blocks))).write.parquet(f"{work}/nodes")
    nodes = spark.read.parquet(f"{work}/nodes")
    above = nodes.select(F.struct(*PREFIX).alias("up"), F.col("node").alias("parent"),
                         F.col("conv_id").alias("parent_conv_id"))
    up = F.struct((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("hash_a"), F.col("up_b").alias("hash_b"))
    linked = join_spread(nodes.withColumn("up", up), above, "up")
    children = linked.filter("parent IS NOT NULL").groupBy(F.col("parent").alias("node")) \
        .agg(F.count(F.lit(1)).alias("n_children"))
    linked.drop("up", "block", "up_a", "up_b").join(children, "node", "left").fillna(0, ["n_children"]) \
        .withColumn("n_leaves", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long")) \
        .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("words")).write.parquet(f"{work}/tree")
    tree = spark.read.parquet(f"{work}/tree")

    totals = subtree_totals(tree, ["n_leaves", "saved_tokens"])
    ended = visits.groupBy("conv_id").agg(F.max(F.struct(*PREFIX)).alias("last")).select("conv_id", "last.*")
    return tree.drop("n_leaves", "saved_tokens").join(totals, "node").join(_digest_of_ids(ended), PREFIX, "left") \
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
