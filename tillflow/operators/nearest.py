"""The most similar of many known texts, found through an index of letter pairs.

An edit changes at most two of a text's letter pairs.  So a known text within k edits of a
text has at least one of any 2k + 1 of its pairs, and only the known texts with one of its
rarest pairs need to be compared.  How many edits matter is found first, from the best match
among known texts that share a rare pair.  Texts so unlike all known ones that this rules
nothing out are compared with the known texts of every length that could match as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.search import text_similarity

# Rare pairs looked up to find a first match, and known texts that one row holds.
FIRST_PAIRS = 3
TEXTS_PER_BLOCK = 200


def _pairs(text: Column) -> Column:
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - 1, F.lit(1))),
                                        lambda i: F.substring(text, i, 2)))


def _best(matches: DataFrame) -> DataFrame:
    """Of all matches of a text the most similar, and of equal ones that with the lowest key."""
    best = F.min(F.struct((-F.col("similarity")).alias("lost"), "key", "similarity"))
    return matches.groupBy("text").agg(best.alias("_b")).select("text", "_b.key", "_b.similarity")


def nearest_texts(texts: DataFrame, known: DataFrame) -> DataFrame:
    """``(text, key, similarity)``: for each distinct ``text`` the entry of ``known (key, norm)``
    whose ``norm`` is most similar (see ``text_similarity``), ties to the lowest key.

    Equal to comparing every text with every entry.  Texts get no row if nothing is known."""
    texts = texts.select("text").distinct().withColumn("size", F.length("text"))
    entries = known.groupBy("norm").agg(F.min("key").alias("key")).withColumn("size", F.length("norm"))
    filed = entries.select(F.explode(_pairs(F.col("norm"))).alias("pair"), "norm", "key")
    spread = filed.groupBy("pair").agg(F.count(F.lit(1)).alias("n"))

    # The pairs of each text, rarest first; pairs that no known text has come before all others.
    asked = texts.select("text", F.explode(_pairs(F.col("text"))).alias("pair")).join(spread, "pair", "left")
    ranked = asked.groupBy("text").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "pair"))).alias("pairs"))

    def compared(rows: DataFrame) -> DataFrame:
        return rows.select("text", F.explode("look").alias("_p")).select("text", "_p.pair").join(filed, "pair") \
            .select("text", "norm", "key").distinct() \
            .select("text", "key", text_similarity(F.col("text"), F.col("norm")).alias("similarity"))

    in_use = F.filter("pairs", lambda p: p["n"] > 0)
    first = _best(compared(ranked.withColumn("look", F.slice(in_use, 1, FIRST_PAIRS)))).select(
        "text", F.col("similarity").alias("least"))
    # A match as good as the first has at most size / least letters, so at most this many edits.
    least = F.greatest(F.coalesce("least", F.lit(0.0)), F.lit(1e-9))
    edits = F.floor((1 - least) * F.col("size") / least + 1e-6)
    bounded = texts.join(ranked, "text").join(first, "text", "left").withColumn("least", F.coalesce("least", F.lit(0.0))) \
        .withColumn("needed", 2 * edits + 1)
    by_pairs = (F.col("needed") <= F.size("pairs")) & (F.col("size") > 1)
    close = compared(bounded.filter(by_pairs).withColumn("look", F.slice("pairs", F.lit(1), F.col("needed").cast("int"))))

    longest = entries.agg(F.max("size")).first()[0] or 0
    lengths = F.sequence(F.ceil(F.col("least") * F.col("size") - 1e-6).cast("int"),
                         F.least(F.floor(F.col("size") / least + 1e-6), F.lit(longest)).cast("int"))
    far = bounded.filter(~by_pairs).withColumn("_lengths", F.when(F.col("least") > 0, lengths).otherwise(
        F.sequence(F.lit(0), F.lit(longest)))).select("text", F.explode("_lengths").alias("size"))
    shelves = entries.withColumn("_block", F.floor(F.rand(7) * F.lit(max(1, entries.count() // TEXTS_PER_BLOCK)))) \
        .groupBy("size", "_block").agg(F.collect_list(F.struct("norm", "key")).alias("_entries"))
    other = far.join(shelves, "size").select("text", F.inline(F.transform("_entries", lambda e: F.struct(
        e["key"].alias("key"), text_similarity(F.col("text"), e["norm"]).alias("similarity")))))
    return _best(close.union(other))
