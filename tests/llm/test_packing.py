"""Packed sequences hold every token once; the texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillflow.llm.packing import first_fit_decreasing, pack_documents, pack_group, text_encoder
from tillflow.llm.queries import packed_pieces
from tillflow.tables import read_table

SCHEMA = "doc_id long, text string, id long, `group` int, ids string, start int"


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts() -> list[str | None]:
    rng = random.Random(3)
    signs = ["a", "Bc", "\u00e9", "12", "!?", "'s", " ", "  ", "\n", "\t", "\u00a0", "\u2003", "\u3000", "\x1c", "\x85", "\u200b"]
    mixed = ["".join(rng.choice(signs) for _ in range(rng.randint(1, 400))) for _ in range(150)]
    return mixed + [None, "", " ", "x" * 30_000, "many words " * 9_000, "the same", "the same"]


def test_ids_equal_those_of_whole_texts(tokenizer):
    encode, model = text_encoder(tokenizer), Tokenizer.from_file(tokenizer)
    for text in [*texts(), " " * 1_000_000, "a<|endoftext|> b"]:
        want = model.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encode(text or ""), "<u4").tolist() == want


def test_first_fit_decreasing_takes_the_first_sequence_with_room():
    rng = random.Random(1)
    sizes = sorted((rng.randint(1, 64) for _ in range(500)), reverse=True)
    rooms, want = [], []
    for item, size in enumerate(sizes):
        number = next((n for n, room in enumerate(rooms) if room >= size), len(rooms))
        if number == len(rooms):
            rooms.append(64)
            want.append([])
        rooms[number] -= size
        want[number].append(item)
    assert first_fit_decreasing(sizes, 64) == want


def test_groups_need_no_padding():
    rng = random.Random(2)
    for tokens in ([1], [64], [65], [3] * 5, [rng.randint(1, 300) for _ in range(400)]):
        packed = pack_group(tokens, 64)
        lengths = [sum(size for _, _, size in pieces) for pieces in packed]
        assert all(0 < n <= 64 and n & (n - 1) == 0 for n in lengths)
        covered = sorted((doc, start + i) for pieces in packed for doc, start, size in pieces for i in range(size))
        assert covered == [(doc, i) for doc, n in enumerate(tokens) for i in range(n)]


def test_every_document_can_be_put_together_again(spark, tokenizer):
    rows = [(None if i == 7 else i // 2, text, 1, 1, "k", 1) for i, text in enumerate(texts())]
    packed = pack_documents(spark.createDataFrame(rows, SCHEMA), tokenizer, length=128, group_bytes=20_000).collect()
    model = Tokenizer.from_file(tokenizer)
    want = Counter(i for _, text, *_ in rows for i in model.encode(text or "", add_special_tokens=False).ids + [0])
    assert Counter(i for r in packed for i in np.frombuffer(r["ids"], "<u4").tolist()) == want
    sequences = defaultdict(list)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], len(r["ids"]) // 4))
    for pieces in sequences.values():
        end = 0
        for offset, count in sorted(pieces):
            assert offset == end
            end += count
        assert end <= 128 and end & (end - 1) == 0
    assert {r["doc_id"] for r in packed} == {r[0] for r in rows}


def test_no_documents(spark, tokenizer):
    assert pack_documents(spark.createDataFrame([], SCHEMA), tokenizer).count() == 0


def test_packed_table(spark, sf_small, tokenizer):
    model, pieces = Tokenizer.from_file(tokenizer), defaultdict(list)
    for r in packed_pieces(spark, sf_small).collect():
        pieces[r["doc_id"]].append(r)
    docs = read_table(spark, sf_small, "documents").collect()
    assert set(pieces) == {d["doc_id"] for d in docs}
    for doc in docs:
        ids = np.array(model.encode(doc["text"] or "", add_special_tokens=False).ids + [0], "<u4")
        end = 0
        for r in sorted(pieces[doc["doc_id"]], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (end, len(ids))
            end += r["length"]
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:end].tobytes())
        assert end == len(ids)
