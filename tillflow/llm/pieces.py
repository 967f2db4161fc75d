"""SentencePiece ids of whole texts through a table of distinct words, and back.

In a vocabulary whose pieces carry the white-space marker only at their beginning, no
piece reaches from one marked word into the next, so a text's ids are those of its
marked words in a row.  Each task segments a distinct marked word once, with the
library itself, and joins the ids back by position.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.session import ship_package

# The library writes a space as this marker and puts one before the text.
_MARK = "▁"
_MARKED_WORD = re.compile(f"[ {_MARK}]+[^ {_MARK}]*")

# Distinct words a task keeps, and characters it encodes before it hands on a batch.
_TABLE_WORDS = 200_000
_BATCH_CHARS = 4_000_000


@functools.lru_cache(maxsize=2)
def _load(name: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=SparkFiles.get(name))


class WordTable:
    """Ids of texts, by way of the ids of their distinct marked words."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor) -> None:
        self.model, self.words = model, {}

    def encode(self, text: str) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        words = _MARKED_WORD.findall(" " + text)
        new = set(words).difference(self.words)
        if new:
            if len(self.words) + len(new) > _TABLE_WORDS:
                self.words.clear()
                new = set(words)
            # The library adds a marker itself, so each word is given without its first;
            # a lone marker would then be empty, and is a piece of its own.
            new.discard(" ")
            new.discard(_MARK)
            listed = list(new)
            for word, ids in zip(listed, self.model.encode([w[1:] for w in listed], num_threads=1)):
                self.words[word] = np.array(ids, np.int32).tobytes()
            self.words[" "] = self.words[_MARK] = np.int32(self.model.piece_to_id(_MARK)).tobytes()
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)


def check_vocabulary(model_path: str) -> str:
    """Raise unless marked words can be segmented by themselves; returns the path."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    crossing = next((p for p in pieces if _MARK in p.lstrip(_MARK)), None)
    if crossing is not None:
        raise ValueError(f"piece {crossing!r} crosses a white-space marker")
    if model.normalize("ﬁ  Ａ ") != f"{_MARK}ﬁ{_MARK}{_MARK}Ａ{_MARK}":
        raise ValueError("the model changes texts before it segments them")
    return model_path


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode every whole text: ``(id_col, ids array<int>)``, one row per input row.

    The ids equal those of the library for the whole text, followed by the end id.  A
    null text is encoded as an empty one, to the end id alone.  ``model_path`` is read
    on the driver and shipped to the tasks.  Raises for a vocabulary with pieces that
    cross white-space markers, or a model that normalises texts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(check_vocabulary(model_path))
    name = model_path.rsplit("/", 1)[-1]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _load(name)
        table, end = WordTable(model), np.array([model.eos_id()], np.int32)

        def batch_of(keys: pa.Array, found: list[np.ndarray]) -> pa.RecordBatch:
            offsets = np.cumsum([0, *(len(x) + 1 for x in found)]).astype(np.int32)
            values = np.concatenate([y for x in found for y in (x, end)])
            return pa.RecordBatch.from_arrays([keys, pa.ListArray.from_arrays(offsets, values)], ["id", "ids"])

        for batch in batches:
            begin, found, chars = 0, [], 0
            for at, text in enumerate(batch["text"]):
                text = text.as_py()
                found.append(table.encode(text))
                chars += len(text)
                if chars >= _BATCH_CHARS:
                    yield batch_of(batch["id"][begin:at + 1], found)
                    begin, found, chars = at + 1, [], 0
            if found:
                yield batch_of(batch["id"][begin:], found)

    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(encode, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, model_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Decode arrays of ids with the library: ``(id_col, ids, text)``; null ids give ''."""
    spark = encoded.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(model_path)
    name = model_path.rsplit("/", 1)[-1]
    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _load(name)
        for batch in batches:
            texts = [model.decode(ids.values.to_numpy().tolist()) if ids.is_valid else "" for ids in batch["ids"]]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["ids"], pa.array(texts, pa.string())],
                                             ["id", "ids", "text"])

    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(decode, f"id {kind}, ids array<int>, text string") \
        .withColumnsRenamed({"id": id_col, "ids": ids_col})
