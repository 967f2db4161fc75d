"""Word use of sources against a plain computation; the rows are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillflow.llm import source_audit
from tillflow.llm.queries import source_word_use
from tillflow.llm.source_audit import audit_sources, share
from tillflow.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, term string, block int, value int, part string"


def plain_audit(docs, min_docs: int, most_terms: int) -> set[tuple]:
    times, seen = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        times[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    found = set()
    for lang in {g[0] for g in times}:
        kept = [t for t, n in seen[lang].items() if n >= min_docs]
        groups = {s: c for (l, s), c in times.items() if l == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}
        all_shares = shares(sum(groups.values(), Counter()))
        own = {s: shares(c) for s, c in groups.items()}
        for s, p in own.items():
            pairs = [(sum(abs(p[t] - q[t]) for t in kept), o) for o, q in own.items() if o != s]
            terms = [(p[t] - all_shares[t], t) for t in kept if groups[s][t] and p[t] > all_shares[t]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, most_terms)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most]
                found |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    return found


def made_up_rows() -> list[tuple[str | None, str | None, str | None]]:
    rng = random.Random(8)
    words = ["Tea", "tea", "cup", "é", "École", "naïve", "x1y", "don't", "日本", "Z", "ß", "milk"]
    rows = [(" ".join(rng.choices(words, range(1, 13), k=rng.randint(0, 30))), rng.choice(["en", "en", None, "fr"]),
             rng.choice(["a", "a", "a", "b", "c", None, "d"])) for _ in range(200)]
    return rows + [(None, "en", "silent"), ("rare", "de", "a"), (None, "de", "b"), ("alone", "it", "a"),
                   ("tea " * 50_000, "fr", "a"), rows[0], rows[0]]


@pytest.mark.parametrize("tile, bits", [(256, 12), (2, 1)])
def test_made_up_rows(spark, monkeypatch, tile, bits):
    monkeypatch.setattr(source_audit, "_TILE", tile)
    monkeypatch.setattr(source_audit, "_BLOCK_BITS", bits)
    docs = spark.createDataFrame([(1, t, l, s, "term", 1, 1, "part") for t, l, s in made_up_rows()], SCHEMA)
    found = audit_sources(docs, min_docs=5, most_terms=4).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_audit(made_up_rows(), 5, 4)


def test_no_documents(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_are_exact_for_large_counts():
    times = np.array([0, 7, 10**13 + 3, 9 * 10**13])
    want = [1 + 1_000_000_000 * (int(t) + 5) // (10**14 + 5 * 999) for t in times]
    assert share(times, np.array(10**14), 999).tolist() == want


def test_documents_table(spark, sf_small):
    docs = read_table(spark, sf_small, "documents").select("text", "lang", "source").collect()
    assert {tuple(r) for r in source_word_use(spark, sf_small).collect()} == plain_audit(docs, 30, 50)
