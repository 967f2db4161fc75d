"""Scoring texts with a bigram language model smoothed by deleted interpolation.

The probability of a word after another mixes three estimates: how often it follows that
word, how often it occurs at all, and a floor for any word.  How far each is to be trusted
depends on how often the context was seen, so contexts are put into buckets by frequency,
and expectation-maximisation finds each bucket's weights on counts from a part of the
training texts that was left out of the estimates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.corpus_counts import KEY_BITS, corpus_counts, into_blocks, look_up
from tillflow.llm.words import follow, mix, word_hashes
from tillflow.session import new_work_dir, ship_package

# Hashes of the text's beginning and end, and the bit that tells words from pairs.
_BEGIN, _END = (mix(np.array([n], np.uint64))[0] for n in (1, 2))
_WORD_BIT = np.uint64(1 << (64 - KEY_BITS))
_BUCKETS = 48
# One in so many blocks of documents is left out for the mixture weights.
_LEFT_OUT = 8
# Held-out pairs with nearly equal estimates are counted together, this many cells a doubling.
_CELLS = 8


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all tokens, each text's words and one end, and of the pairs they end; and
    the offsets of the texts' tokens."""
    hashes, bounds = word_hashes(texts)
    words = np.insert(hashes, bounds[1:], _END)
    bounds = bounds + np.arange(len(bounds))
    before = np.concatenate(([_BEGIN], words[:-1])) if len(words) else words
    before[bounds[:-1]] = _BEGIN
    return words | _WORD_BIT, follow(before, words) & ~_WORD_BIT, bounds


def _context_counts(counts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How often the word before each token was seen.  A text begins as often as one ends."""
    before = np.concatenate((counts[:1], counts[:-1]))
    before[bounds[:-1]] = counts[bounds[1:] - 1]
    return before


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.log2(context + 1.0)).astype(np.int64), _BUCKETS - 1)


def mixture_weights(cells: np.ndarray, words: int, distinct: int, rounds: int = 60) -> np.ndarray:
    """Weights (buckets by pair, word, floor) by expectation-maximisation.

    ``cells`` has rows (bucket, cell of the pair's relative frequency or -1, cell of the
    word's count or -1, held-out occurrences).  Each estimate starts with one occurrence
    of its own, so a bucket without held-out pairs weighs them alike."""
    bucket, pair, word, n = cells.T.astype(np.float64)
    estimates = np.stack([np.where(pair < 0, 0, 2 ** (-pair / _CELLS)),
                          np.where(word < 0, 0, 2 ** (word / _CELLS) / max(words, 1)),
                          np.full(len(n), 1 / (distinct + 1))], axis=1)
    weights = np.full((_BUCKETS, 3), 1 / 3)
    at = bucket.astype(np.int64)
    for _ in range(rounds):
        share = weights[at] * estimates
        share *= (n / share.sum(axis=1))[:, None]
        sums = np.ones((_BUCKETS, 3))
        np.add.at(sums, at, share)
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                blocks: int | None = None) -> DataFrame:
    """Score every whole text with a model of the rows for which ``learn`` is true.

    Tokens are words with A to Z lower-cased, then one end.  Returns one row per input row:
    ``(id_col, learnt, n_tokens, n_known, train_tokens, base_score, score)``.  ``n_known``
    counts tokens seen in training, ``base_score`` is the log10 probability under add-one
    smoothed word frequencies and ``score`` that under the model.  A null text is empty and
    has its end alone; ``learn`` counts as false where it is null.  Without rows to learn
    from, every token has the floor's probability.  Other columns are not read.

    All counts cover all training rows; words and pairs are told apart by 50-bit hashes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    blocks = blocks or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    work = new_work_dir(spark, "ngram_model")
    texts = into_blocks(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                                    F.coalesce(learn, F.lit(False)).alias("learnt")), "id", blocks)

    def grams(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words, pairs, bounds = _tokens(rows["text"])
        learnt = np.repeat(rows["learnt"].to_numpy(), np.diff(bounds)).astype(np.uint64)
        counts = np.zeros((2, 2 * len(words)), np.uint64)
        left_out = len(rows) > 0 and rows["block"][0].as_py() % _LEFT_OUT == 0
        counts[int(left_out)] = np.tile(learnt, 2)
        return np.concatenate([words, pairs]), counts

    def tally(keys: np.ndarray, totals: np.ndarray) -> list[int]:
        """Distinct words, and their occurrences in and outside the estimates."""
        own = totals[:, (keys & np.uint64(1)) == 1]
        return [int((own.sum(axis=0) > 0).sum()), int(own[0].sum()), int(own[1].sum())]

    corpus_counts(texts, grams, 2, blocks, tally).write.parquet(f"{work}/counts")
    answers = spark.read.parquet(f"{work}/counts")
    distinct, kept_words, left_words = (x or 0 for x in answers.select(
        *[F.sum(F.get("tally", F.lit(i))) for i in range(3)]).first())
    all_words = kept_words + left_words

    def held_out_cells(key: tuple[pa.Scalar], rows: pa.Table, told: pa.Table) -> pa.Table:
        words, pairs, bounds = _tokens(rows["text"])
        counts = look_up(told, np.concatenate([words, pairs]), 2)[0]
        word, pair = counts[:len(words)], counts[len(words):]
        context = _context_counts(word, bounds)
        with np.errstate(divide="ignore", invalid="ignore"):
            pair_cell = np.where(pair > 0, np.rint(-_CELLS * np.log2(pair / np.maximum(context, 1))), -1)
            word_cell = np.where(word > 0, np.rint(_CELLS * np.log2(word)), -1)
        learnt = np.repeat(rows["learnt"].to_numpy(), np.diff(bounds)).astype(bool)
        cells = np.stack([_bucket(context), np.maximum(pair_cell, -1), word_cell], axis=1)[learnt].astype(np.int64)
        cells, n = np.unique(cells, axis=0, return_counts=True)
        return pa.table([pa.array(c, pa.int64()) for c in (*cells.T, n)], names=["bucket", "pair", "word", "n"])

    left_out = F.col("block") % _LEFT_OUT == 0
    cells = texts.filter(left_out).groupBy("block").cogroup(answers.filter(left_out).groupBy("block")).applyInArrow(
        held_out_cells, "bucket long, pair long, word long, n long").groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n"))
    weights = mixture_weights(cells.toPandas().to_numpy(np.int64).reshape(-1, 4), kept_words, distinct)

    def score(key: tuple[pa.Scalar], rows: pa.Table, told: pa.Table) -> pa.Table:
        words, pairs, bounds = _tokens(rows["text"])
        counts = look_up(told, np.concatenate([words, pairs]), 2).sum(axis=0)
        word, pair = counts[:len(words)], counts[len(words):]
        context = _context_counts(word, bounds)
        trust = weights[_bucket(context)]
        chance = trust[:, 0] * pair / np.maximum(context, 1) + trust[:, 1] * word / max(all_words, 1) \
            + trust[:, 2] / (distinct + 1)
        sums = [np.add.reduceat(x, bounds[:-1]) for x in (
            (word > 0).astype(np.int64), np.log10((word + 1) / (all_words + distinct + 1)), np.log10(chance))]
        return pa.table({"id": rows["id"], "learnt": rows["learnt"], "n_tokens": pa.array(np.diff(bounds), pa.int64()),
                         "n_known": sums[0], "train_tokens": pa.array([all_words] * len(rows), pa.int64()),
                         "base_score": sums[1], "score": sums[2]})

    kind = dict(texts.dtypes)["id"]
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"id {kind}, learnt boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double").withColumnRenamed("id", id_col)
