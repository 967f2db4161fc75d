"""Substring deduplication by hashing lines and short paragraphs.

A text is cut into sentences at line ends and after ``.``, ``!`` and ``?``.  From each
sentence a paragraph of whole sentences is taken that has just enough words.  Paragraphs
of just enough words also start at words chosen by their hashes alone, at least one in
every _WINDOW words, so passages without a whole sentence have them too.  Digests of the
paragraphs, in lower case and without white space, are grouped over all documents; the
earliest occurrence of each stays, and the others are removed from the text.  Paragraphs
overlap, so a passage that is pasted into other text is found wherever it lies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.corpus_counts import corpus_counts, into_blocks, look_up
from tillflow.llm.spread import join_spread
from tillflow.llm.words import binary_parts, mix, text_slices, text_words
from tillflow.session import new_work_dir, ship_package

_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?"])
_LINE_END = ord("\n")
_FACTOR = 0xC2B2AE3D27D4EB4F
# Words in a row of which the one with the lowest hash starts a paragraph; a power of two.
_WINDOW = 8


def _slide(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of each _WINDOW values in a row."""
    step = 1
    while step < _WINDOW:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def _chosen(hashes: np.ndarray, text_of: np.ndarray) -> np.ndarray:
    """Positions of the words that have the lowest hash of some window in their text."""
    if len(hashes) < _WINDOW:
        return np.zeros(0, np.int64)
    whole = text_of[:1 - _WINDOW] == text_of[_WINDOW - 1:]
    lowest = np.where(whole, _slide(hashes, np.minimum), np.uint64(0))
    # No window around a word has a lowest hash above the word's own.
    return np.flatnonzero(_slide(np.pad(lowest, _WINDOW - 1), np.maximum) == hashes)


def paragraphs(texts: pa.Array, least_words: int) -> dict[str, np.ndarray]:
    """All paragraphs of the texts, in order: ``text`` (its position), ``begin`` and ``end`` in
    bytes of the text, and ``digest``.  A paragraph does not go beyond its text; what follows the
    last full paragraph of a text belongs to that one."""
    parts = [_paragraphs(texts[:0], least_words)]
    for first, some in text_slices(texts):
        parts.append(_paragraphs(some, least_words))
        parts[-1]["text"] += first
    return {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}


def _paragraphs(texts: pa.Array, least_words: int) -> dict[str, np.ndarray]:
    offsets, data = binary_parts(texts)
    hashes, begins, ends, bounds = text_words(texts)
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    lines = np.concatenate(([0], np.cumsum(data == _LINE_END)))
    # A sentence starts with a text, after a line end, or after a word that ends one.
    starts = np.ones(len(hashes), dtype=bool)
    starts[1:] = (text_of[1:] != text_of[:-1]) | _ENDS[data[ends[:-1] - 1]] | (lines[begins[1:]] > lines[ends[:-1]])
    first = np.flatnonzero(starts)
    # The paragraph ends where the first sentence starts that is far enough.
    after = np.append(first, len(hashes))
    last = after[np.searchsorted(after, np.minimum(first + least_words, len(hashes)))]
    chosen = _chosen(hashes, text_of)
    first, last = np.concatenate((first, chosen)), np.concatenate((last, chosen + least_words))
    first, last = np.divmod(np.unique(first * (len(hashes) + least_words + 1) + last), len(hashes) + least_words + 1)
    # Only full paragraphs count, so they do not depend on which text comes next.
    text_end = bounds[text_of[first] + 1]
    inside = (first + least_words <= text_end) & (last <= text_end)
    first, last = first[inside], last[inside]
    # Sums with falling powers give the digest of any run of words.
    power = np.multiply.accumulate(np.full(len(hashes) + 1, _FACTOR, np.uint64))
    inverse = np.multiply.accumulate(np.full(len(hashes) + 1, pow(_FACTOR, -1, 1 << 64), np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * power[:-1], dtype=np.uint64)))
    digest = mix((sums[last] - sums[first]) * inverse[first]) if len(first) else np.zeros(0, np.uint64)
    base = offsets[text_of[first]]
    return {"text": text_of[first], "begin": begins[first] - base, "end": ends[last - 1] - base, "digest": digest}


def repeated_passages(docs: DataFrame, least_words: int = 20, id_col: str = "doc_id", text_col: str = "text",
                      blocks: int | None = None) -> DataFrame:
    """Passages that an earlier document, or an earlier place in the same one, already has.

    Returns one row per removed passage: ``(id_col, begin, end, first_id, text)``: its bytes
    [begin, end) in the original UTF-8 text, the document that keeps the earliest
    occurrence of its first paragraph, and the passage itself.  Documents rank by id; a
    null id has no rank and its document is not searched.  Overlapping paragraphs are
    joined.  Passages of fewer than ``least_words`` words are left alone, as are null
    texts.  Every passage of ``least_words + _WINDOW - 1`` words is found, wherever it
    starts; up to ``_WINDOW - 1`` words at each of its ends may stay.  Repeated rows with
    one id count as one document; different texts with one id are not compared.
    """
    spark = docs.sparkSession
    ship_package(spark)
    blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    work = new_work_dir(spark, "passages")
    texts = into_blocks(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                        .filter("id is not null and text is not null"), "id", blocks)

    def grams(rows: pa.Table) -> tuple[np.ndarray, None]:
        return paragraphs(rows["text"], least_words)["digest"], None

    def repeats(key: tuple[pa.Scalar], rows: pa.Table, answers: pa.Table) -> pa.Table:
        return _stretches(key[0].as_py(), rows.select(["id", "text"]), answers, least_words)

    answers = corpus_counts(texts, grams, 1, blocks)
    texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        repeats, "block int, stretch long, id long, begin long, text binary, "
                 "parts array<struct<from:long,to:long,digest:long,again:boolean>>").write.parquet(f"{work}/repeats")
    found = spark.read.parquet(f"{work}/repeats")

    # The earliest document comes from a partial minimum, and goes back to each block of
    # documents that asks, so a passage that is everywhere fills no task.
    rows = found.select("block", "stretch", "id", F.inline("parts"))
    earliest = rows.groupBy("digest").agg(F.min("id").alias("first_id"))
    later = join_spread(rows, earliest, "digest").filter("again or id > first_id")
    return later.select("block", "stretch", "from", "to", "first_id").groupBy("block").cogroup(
        spark.read.parquet(f"{work}/repeats").drop("parts").groupBy("block")).applyInArrow(
        _join_spans, "id long, begin long, end long, first_id long, text string").withColumnRenamed("id", id_col)


def _stretches(block: int, rows: pa.Table, answers: pa.Table, least_words: int) -> pa.Table:
    """Stretches of text that repeated paragraphs cover without a gap, with these paragraphs.

    ``again`` marks a paragraph that its own text has before; where the two overlap, it
    starts at the end of the first, which can then stay whole."""
    rows = rows.group_by(["id", "text"]).aggregate([])
    found = paragraphs(rows["text"], least_words)
    often = look_up(answers, found["digest"], 1)[0] > 1
    text, begin, end, digest = (found[c][often] for c in ("text", "begin", "end", "digest"))
    order = np.lexsort((digest, text))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (text[order][1:] != text[order][:-1]) | (digest[order][1:] != digest[order][:-1])
    first = np.empty(len(order), np.int64)
    first[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    again = first != np.arange(len(order))

    offsets, data = binary_parts(rows["text"])
    reach = np.maximum.accumulate(offsets[text] + end)
    starts = np.ones(len(text), dtype=bool)
    starts[1:] = (text[1:] != text[:-1]) | ((offsets[text] + begin)[1:] > reach[:-1])
    head = np.flatnonzero(starts)
    bounds = np.append(head, len(text))
    spans = zip((offsets[text] + begin)[head], reach[bounds[1:] - 1])
    parts = pa.StructArray.from_arrays(
        [pa.array(np.where(again, np.maximum(begin, end[first]), begin), pa.int64()), pa.array(end, pa.int64()),
         pa.array(digest.view(np.int64), pa.int64()), pa.array(again)], ["from", "to", "digest", "again"])
    return pa.table({
        "block": pa.array(np.full(len(head), block), pa.int32()), "stretch": pa.array(np.arange(len(head)), pa.int64()),
        "id": pa.array(rows["id"].to_numpy()[text[head]], pa.int64()), "begin": pa.array(begin[head], pa.int64()),
        "text": pa.array([data[a:b].tobytes() for a, b in spans], pa.binary()),
        "parts": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), parts)})


def _join_spans(spans: pa.Table, stretches: pa.Table) -> pa.Table:
    """Join the overlapping spans of each stretch, and cut their text from it."""
    stretch, begin, end, first_id = (spans[c].to_numpy() for c in ("stretch", "from", "to", "first_id"))
    order = np.lexsort((end, begin, stretch))
    stretch, begin, end, first_id = stretch[order], begin[order], end[order], first_id[order]
    # Ends of later stretches are higher, so one running maximum serves all.
    reach = np.maximum.accumulate((stretch << 32) + end)
    starts = np.ones(len(order), dtype=bool)
    starts[1:] = (stretch << 32)[1:] + begin[1:] > reach[:-1]
    head = np.flatnonzero(starts)
    end = reach[np.append(head, len(order))[1:] - 1] & 0xFFFFFFFF
    stretches = stretches.sort_by("stretch")
    of = stretch[head]
    at = begin[head] - stretches["begin"].to_numpy()[of]
    offsets, data = binary_parts(stretches["text"])
    texts = [data[a:a + n].tobytes().decode("utf-8", "replace") for a, n in zip(offsets[of] + at, end - begin[head])]
    return pa.table({
        "id": pa.array(stretches["id"].to_numpy()[of], pa.int64()), "begin": pa.array(begin[head], pa.int64()),
        "end": pa.array(end, pa.int64()), "first_id": pa.array(first_id[head], pa.int64()),
        "text": pa.array(texts, pa.string())})


def remove_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with the ``passages`` that ``repeated_passages`` found taken out."""
    cuts = passages.groupBy(F.col(id_col).alias("cut_id")).agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("cuts"))
    raw = F.col(text_col).cast("binary")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<binary>").alias("parts"))
    walked = F.aggregate("cuts", start, lambda acc, c: F.struct(
        c["end"].alias("at"), F.concat(acc["parts"], F.array(F.substring(raw, acc["at"].cast("int") + 1, (c["begin"] - acc["at"]).cast("int")))).alias("parts")))
    rest = F.substring(raw, walked["at"].cast("int") + 1, F.octet_length(text_col))
    joined = F.aggregate(F.concat(walked["parts"], F.array(rest)), F.lit(b""), lambda a, b: F.concat(a, b))
    return docs.join(cuts, docs[id_col] == cuts["cut_id"], "left") \
        .withColumn(text_col, F.when(F.col("cuts").isNull(), F.col(text_col)).otherwise(joined.cast("string"))) \
        .drop("cut_id", "cuts")
