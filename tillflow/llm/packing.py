"""Packing of tokenised documents into training sequences of one length.

Documents are dealt at random into groups of bounded size, and each group is packed on its
own.  A document's whole sequences stand alone; its rest is placed first-fit decreasing:
longest rests first, each into the first sequence with room for it, which a tournament tree
over the free room finds in logarithmic time.  What room is left is filled with cuttings
from the emptiest sequences, and the last open sequence becomes sequences whose lengths are
powers of two, which need no padding.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.session import ship_package

# How byte-level tokenizers part a text before they merge bytes.
_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _sign_bytes() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for: visible Latin-1 signs for
    themselves, and the signs from U+0100 for the other bytes in turn."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.cache
def text_encoder(tokenizer: str) -> Callable[[str], bytes]:
    """A function from texts to token ids, as little-endian 32-bit integers.

    ``tokenizer`` is the JSON file of a byte-level BPE whose ids follow its merges.  tiktoken
    reads the same vocabulary several times as fast; it gives up on some texts, such as a
    million spaces in a row, which the tokenizers library then encodes."""
    import tiktoken
    with open(tokenizer, encoding="utf-8") as file:
        described = json.load(file)
    sign = _sign_bytes()
    special = {t["content"]: t["id"] for t in described["added_tokens"]}
    ranks = {bytes(map(sign.__getitem__, token)): number for token, number in described["model"]["vocab"].items()
             if token not in special}
    fast = tiktoken.Encoding(tokenizer, pat_str=_PARTS, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> bytes:
        try:
            return fast.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        except ValueError:
            from tokenizers import Tokenizer
            return np.array(Tokenizer.from_file(tokenizer).encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    return encode


class OpenSequences:
    """Free room of sequences, the leaves of a tree whose nodes hold the largest room below."""

    def __init__(self, count: int, length: int):
        self.leaves = 1 << max(0, count - 1).bit_length()
        self.room = [length] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Take ``size`` from the first sequence that has it free, and return its number."""
        room, at = self.room, 1
        while at < self.leaves:
            at *= 2
            if room[at] < size:
                at += 1
        room[at] -= size
        number = at - self.leaves
        while at > 1:
            at //= 2
            room[at] = max(room[2 * at], room[2 * at + 1])
        return number


def first_fit_decreasing(sizes: list[int], length: int) -> list[list[int]]:
    """Numbers of the items in each sequence; ``sizes`` fall and none is above ``length``."""
    tree, found = OpenSequences(len(sizes), length), []
    for item, size in enumerate(sizes):
        number = tree.place(size)
        if number == len(found):
            found.append([])
        found[number].append(item)
    return found


def fill_up(sequences: list[list[tuple[int, int, int]]], length: int) -> list[list[tuple[int, int, int]]]:
    """Leave no sequence with padding.  Pieces are (document, start, length).

    The emptiest sequences are taken apart to fill the room in the fullest; the one that
    remains is cut at powers of two."""
    load = lambda pieces: sum(size for _, _, size in pieces)
    order = sorted((list(pieces) for pieces in sequences), key=load, reverse=True)
    into, last = 0, len(order) - 1
    free = length - load(order[0]) if order else 0
    while into < last:
        if not free:
            into += 1
            free = length - load(order[into])
        elif not order[last]:
            last -= 1
        else:
            doc, start, size = order[last].pop()
            taken = min(size, free)
            order[into].append((doc, start, taken))
            free -= taken
            if taken < size:
                order[last].append((doc, start + taken, size - taken))
    rest = order[into] if order else []
    done, size = order[:into], load(rest)
    while rest:
        part, space = [], 1 << (size.bit_length() - 1)
        size -= space
        while space:
            doc, start, count = rest.pop(0)
            taken = min(count, space)
            part.append((doc, start, taken))
            space -= taken
            if taken < count:
                rest.insert(0, (doc, start + taken, count - taken))
        done.append(part)
    return done


def pack_group(tokens: list[int], length: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (document, start, length) for documents of these many tokens."""
    whole = [[(doc, start, length)] for doc, n in enumerate(tokens) for start in range(0, n - length + 1, length)]
    rests = sorted(((n % length, doc) for doc, n in enumerate(tokens) if n % length), key=lambda r: (-r[0], r[1]))
    packed = first_fit_decreasing([size for size, _ in rests], length)
    pieces = [[(rests[i][1], tokens[rests[i][1]] - rests[i][0], rests[i][0]) for i in items] for items in packed]
    return whole + fill_up(pieces, length)


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0, id_col: str = "doc_id",
                   text_col: str = "text", group_bytes: int = 8 << 20) -> DataFrame:
    """Cut all documents into pieces and lay these into sequences of at most ``length`` tokens.

    A document is the ids of its text by the byte-level BPE ``tokenizer`` file, then
    ``end_id``; a null or empty text is that id alone.  Returns one row for each piece:
    ``(id_col, start, ids, doc_tokens, sequence_id, offset)``, where ``start`` counts the
    document's tokens before the piece, ``ids`` holds little-endian 32-bit integers and
    ``offset`` is the piece's place in its sequence.  Every sequence's length is ``length``
    (a power of two) or a smaller power of two, so none needs padding.

    Repeated rows and rows with a null id are packed like any other.  A group holds about
    ``group_bytes`` of text, or one longer document, in one task.
    """
    if length < 1 or length & (length - 1):
        raise ValueError("length must be a power of two")
    spark = docs.sparkSession
    ship_package(spark)
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    groups = size // group_bytes + 1
    # Groups follow from a row's number, so copies of one row are spread like other rows.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")) \
        .withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    kind = rows.schema["id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = text_encoder(tokenizer)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = [encode_text(text.as_py() or "") + end for text in part["text"]]
                yield pa.RecordBatch.from_arrays([part["group"], part["id"], pa.array(ids, pa.binary())],
                                                 ["group", "id", "ids"])

    def pack(key: tuple[pa.Scalar], part: pa.Table) -> pa.Table:
        texts = part["ids"].to_pylist()
        found = [(doc, start, count, number, offset)
                 for number, pieces in enumerate(pack_group([len(t) // 4 for t in texts], length))
                 for (doc, start, count), offset in zip(pieces, np.cumsum([0] + [p[2] for p in pieces]).tolist())]
        doc, start, count, number, offset = (list(column) for column in zip(*found))
        return pa.table({
            id_col: part["id"].take(pa.array(doc)), "start": pa.array(start, pa.int64()),
            "ids": pa.array([texts[d][4 * s:4 * (s + n)] for d, s, n in zip(doc, start, count)], pa.binary()),
            "doc_tokens": pa.array([len(texts[d]) // 4 for d in doc], pa.int64()),
            "sequence_id": pa.array([(key[0].as_py() << 32) + n for n in number], pa.int64()),
            "offset": pa.array(offset, pa.int64())})

    encoded = rows.mapInArrow(encode, f"group long, id {kind}, ids binary")
    return encoded.groupBy("group").applyInArrow(
        pack, f"`{id_col}` {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long")
