"""Trees of conversations and their subtree totals, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from tillflow.llm.contraction import subtree_totals
from tillflow.llm.conversation_trie import conversation_trie
from tillflow.operators import scan

TURNS = "conv_id long, turn int, role string, text string, depth int, node string, words int, block int"


def totals(parents: dict[int, int | None], values: dict[int, int]) -> dict[int, int]:
    found = dict(values)
    depth = {}
    for node in parents:
        path = [node]
        while parents[path[-1]] is not None:
            path.append(parents[path[-1]])
        depth[node] = len(path)
    for node in sorted(parents, key=depth.get, reverse=True):
        if parents[node] is not None:
            found[parents[node]] += found[node]
    return found


def trees() -> dict[str, dict[int, int | None]]:
    rng = random.Random(4)
    shuffled = rng.sample(range(300), 300)
    return {"one node": {5: None}, "chain": {n: None if i == 0 else shuffled[i - 1] for i, n in enumerate(shuffled)},
            "star": {0: None} | {i: 0 for i in range(1, 50)},
            "comb": {0: None} | {i: i - 2 if i % 2 == 0 else i - 1 for i in range(1, 80)},
            "two random trees": {0: None, 1: None} | {i: rng.randrange(max(0, i - 9), i) for i in range(2, 200)}}


@pytest.mark.parametrize("kind", ["one node", "chain", "star", "comb", "two random trees"])
def test_subtree_totals(spark, kind):
    parents = trees()[kind]
    values = {n: n % 7 for n in parents}
    tree = spark.createDataFrame([(n, p, values[n], 1) for n, p in parents.items()], "node long, parent long, v long, n long")
    found = subtree_totals(tree, ["v", "n"]).collect()
    want, sizes = totals(parents, values), totals(parents, {n: 1 for n in parents})
    assert sorted(map(tuple, found)) == sorted((n, want[n], sizes[n]) for n in parents)


def test_worked_example(spark):
    rows = [(1, 1, "user", "hi there"), (1, 2, "bot", "hello"), (2, 1, "user", "hi there"), (2, 2, "bot", "bye"),
            (2, 2, "bot", "bye"), (3, None, "user", "hi there"), (7, 1, None, None), (None, 1, "user", "lost")]
    turns = spark.createDataFrame([(*r, 1, "k", 1, 1) for r in rows], TURNS)
    named = spark.createDataFrame([(9,), (3,), (None,)], "conv_id long")
    ended = lambda *ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert sorted(map(tuple, conversation_trie(turns, named).collect()), key=lambda r: (r[1], r[0])) == [
        (1, 0, None, 5, 2, 3, 4, ended(9)),
        (1, 1, 1, 3, 2, 2, 4, ended(3)), (7, 1, 1, 1, 0, 1, 0, ended(7)),
        (1, 2, 1, 1, 0, 1, 0, ended(1)), (2, 2, 1, 1, 1, 1, 0, ended()),
        (2, 3, 2, 1, 0, 1, 0, ended(2))]


def test_long_conversation_and_many_equal_ones(spark, monkeypatch):
    """One conversation is cut into pieces, and 600 equal ones end at one node."""
    monkeypatch.setattr(scan.assign_chunks, "__defaults__", (100, *scan.assign_chunks.__defaults__[1:]))
    long = [(5000, t, "user", f"step {t}") for t in range(700)]
    equal = [(c, t, "user", f"step {t}") for c in range(600) for t in range(3)]
    turns = spark.createDataFrame([(*r, 1, "k", 1, 1) for r in long + equal], TURNS)
    found = {r["depth"]: r for r in conversation_trie(turns).collect()}
    assert len(found) == 701 and all(r["n_leaves"] == 1 for r in found.values())
    assert [found[d]["n_convs"] for d in (0, 3, 4, 700)] == [601, 601, 1, 1]
    assert [found[d]["saved_tokens"] for d in (0, 1, 3, 4)] == [3600, 3600, 1200, 0]
    assert found[3]["ends_sha256"] == hashlib.sha256(",".join(map(str, range(600))).encode()).hexdigest()


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0
