"""Corpus operators against brute-force versions, on small rows made up for the tests.

The rows hold null ids and texts, empty and very long texts, repeated rows, and columns
named like those the operators use inside."""

from __future__ import annotations

import functools
import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillflow.llm.exact_dedup import exact_duplicates, golomb_decode, golomb_encode
from tillflow.llm.jaccard_join import Similarity, similar_documents
from tillflow.llm.language import ByteTagger, identify_language, train_tagger
from tillflow.llm.mixing import mix_sources
from tillflow.llm.ngram_model import score_texts
from tillflow.llm.passages import paragraphs, remove_passages, repeated_passages
from tillflow.llm.pieces import decode_ids, encode_texts
from tillflow.llm.top_scores import top_scores
from tillflow.llm.url_rules import UrlRule, judge_urls
from tillflow.llm.warc import archive_round_trip
from tillflow.llm.words import word_hashes
from tillflow.session import new_work_dir

SCHEMA = ("doc_id long, text string, source string, lang string, id int, row int, block int, key string, "
          "digest int, size int, n int")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


@functools.cache
def rows() -> list[tuple[int | None, str | None, str | None]]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 120))) for _ in range(60)]
    texts += [t.replace(" ", "\n  ", 3) for t in texts[:12]]
    texts += [t + " " + word() for t in texts[:20]] + [t.upper() for t in texts[20:24]]
    texts += [None, None, "", " \t\n", "42 !", "word " * 30_000, "x" * 70_000, "a b", "a b"]
    found = [(i, t, rng.choice(["s1", "s1", "s1", "s2", None])) for i, t in enumerate(texts)]
    return found + [found[3], found[3], (None, texts[5], "s2"), (None, "only here", None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, s, None, 1, 1, 1, "k", 1, 1, 1) for i, t, s in rows()], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def lowest(ids: list[int | None]) -> int | None:
    return min((i for i in ids if i is not None), default=None)


def test_regular_long_words_have_hashes_of_their_own():
    # Made up for the test: Thue-Morse words, whose polynomials agree modulo 2**64.
    word, other = "a", "b"
    for _ in range(11):
        word, other = word + other, other + word
    hashes, bounds = word_hashes(pa.array([word, other, word.upper(), f"{other} c"]))
    assert hashes[0] == hashes[2] != hashes[1] == hashes[3]
    assert bounds.tolist() == [0, 1, 2, 3, 5]


def test_golomb_code_round_trip():
    rng = np.random.default_rng(0)
    for values in (np.array([7], np.uint64), np.unique(rng.integers(0, 2**64, 5000, np.uint64)),
                   np.array([0, 1, 2, 2**64 - 1], np.uint64)):
        assert (golomb_decode(len(values), *golomb_encode(values)) == values).all()


def test_exact_duplicates(docs, no_docs):
    groups = defaultdict(list)
    for i, text, _ in rows():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = Counter((i, lowest(ids), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)
    found = exact_duplicates(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == want
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter({hashlib.sha256(t.encode()).hexdigest(): 1 for t in groups})
    assert exact_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("want", [Similarity(3, 90), Similarity(5, 80), Similarity(1, 50)])
def test_similar_documents(docs, no_docs, want):
    def shingles(text):
        w = words_of(text)
        return {tuple(w[i:i + want.words]) for i in range(max(1, len(w) - want.words + 1))} if w else set()

    sets = [shingles(t) for _, t, _ in rows()]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= want.percent * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    ids = [i for i, _, _ in rows()]
    expected = Counter((ids[a], len(sets[a]), lowest([i for i, g in zip(ids, group) if g == group[a]]))
                       for a in range(len(sets)))
    found = similar_documents(docs, want).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected
    assert similar_documents(no_docs, want).count() == 0


def test_a_short_document_alone_in_its_block(spark):
    short = spark.createDataFrame([(1, "two words")], "doc_id long, text string")
    assert [tuple(r) for r in similar_documents(short, Similarity(words=5)).collect()] == [(1, 1, 1)]


def test_large_clusters_are_compared_in_parts(spark, monkeypatch):
    """Near copies made up for the test: two groups, each cut into several parts."""
    texts = [(g * 100 + i, " ".join(f"w{g}x{n}" for n in range(60)) + f" end{i}") for g in range(2) for i in range(30)]
    near = spark.createDataFrame(texts, "doc_id long, text string")
    monkeypatch.setattr("tillflow.llm.jaccard_join._PART_SHINGLES", 300)
    found = {r.doc_id: r.component_id for r in similar_documents(near, Similarity(3, 90)).collect()}
    assert found == {i: i // 100 * 100 for i, _ in texts}


def test_mix_meets_its_targets(docs, no_docs):
    found = mix_sources(docs).collect()
    assert Counter((r.doc_id, r.size) for r in found) == Counter((i, len(words_of(t))) for i, t, _ in rows())
    assert all(0 <= r.copies <= 2 and r.taken == r.copies * r.size for r in found)
    by_source = defaultdict(int)
    for r in found:
        by_source[(r.source_size, r.target)] += r.taken
    assert math.isclose(sum(t for _, t in by_source), 1.5 * sum(s for s, _ in by_source), rel_tol=1e-9)
    assert all(target <= 2 * size + 1e-6 for size, target in by_source)
    assert sorted(map(str, found)) == sorted(map(str, mix_sources(docs).collect()))
    assert mix_sources(no_docs).count() == 0


def test_text_scores(docs, no_docs):
    learn = F.col("doc_id") % 3 != 0
    found = score_texts(docs, learn).collect()
    tokens = [(i, [*words_of(t), "end"]) for i, t, _ in rows()]
    counts = Counter(w for i, ws in tokens if i is not None and i % 3 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    want = Counter((i, len(ws), sum(counts[w] > 0 for w in ws),
                    round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in ws), 4)) for i, ws in tokens)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in found) == want
    assert all(r.train_tokens == total and r.score < 0 for r in found)
    assert score_texts(no_docs, learn).count() == 0


def test_paragraphs_do_not_depend_on_the_order_of_texts():
    texts = [t for _, t, _ in rows()] + ["One two. Three four five.", "Six seven eight nine ten. Eleven."]
    found = [sorted(paragraphs(pa.array(order), 6)["digest"].tolist()) for order in (texts, texts[::-1])]
    assert found[0] == found[1] and found[0]
    assert len(paragraphs(pa.array([None, ""]), 6)["digest"]) == 0


def test_pasted_passages_are_found_and_removed(spark, no_docs):
    rng = random.Random(3)
    sentence = lambda: " ".join("".join(rng.choice("klmnop") for _ in range(6)) for _ in range(8)).capitalize() + "."
    own = [" ".join(sentence() for _ in range(6)) for _ in range(12)]
    passage = " ".join(sentence() for _ in range(7))
    texts = [t.replace(". ", f" {passage} ", 1) if i in (2, 5, 9) else t for i, t in enumerate(own)]
    frame = spark.createDataFrame([*enumerate(texts), (20, None), (None, texts[2])], "doc_id long, text string")
    found = repeated_passages(frame).collect()
    assert {r.doc_id for r in found} == {5, 9} and {r.first_id for r in found} == {2}
    for r in found:
        assert texts[r.doc_id].encode()[r.begin:r.end].decode() == r.text and r.text in passage
    left = {r.doc_id: r.text for r in remove_passages(frame, repeated_passages(frame)).collect()}
    assert left[2] == texts[2] and left[0] == texts[0] and len(left[5]) == len(texts[5]) - sum(len(r.text) for r in found if r.doc_id == 5)
    assert repeated_passages(no_docs).count() == 0


def test_passages_without_sentence_ends_are_found(spark):
    """Words made up for the test: 51 of them, pasted into texts that hold no sentence end."""
    rng = random.Random(8)
    make = lambda n: " ".join("".join(rng.choice("klmnop") for _ in range(7)) for _ in range(n))
    passages = [make(51) for _ in range(20)]
    texts = [f"{make(30 + i)} {p} {make(25)}" for _ in range(2) for i, p in enumerate(passages)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in repeated_passages(frame).collect()}
    assert set(found) == set(range(20, 40))
    for i, r in found.items():
        assert r.first_id == i - 20 and r.text in passages[i - 20] and len(r.text.split()) >= 51 - 2 * 7
        assert texts[i].encode()[r.begin:r.end].decode() == r.text


def test_the_first_of_overlapping_repeats_stays_whole(spark):
    frame = spark.createDataFrame([(1, "very " * 100), (1, "very " * 100), (2, "very " * 60)], "doc_id long, text string")
    left = {(r.doc_id, r.text.strip()) for r in remove_passages(frame, repeated_passages(frame)).collect()}
    assert left == {(1, " ".join(["very"] * 20)), (2, "")}


def test_url_rules(spark):
    rules = [UrlRule("block", "net"), UrlRule("allow", "a.net", "/en/"), *[UrlRule("block", f"h{i}.org", f"/{i}") for i in range(40)]]
    urls = [None, "", "no scheme", "http://A.net/en/x?q#f", "http://b.a.net/en", "https://xnet/", "http://x.com/y.net/",
            "http://net", "http://net/", "ftp://h39.org/39/1", "http://q.h7.org/7", "http://é.net/" + "z" * 5000, "http://x.net#a/"]

    def judge(url):
        rest = (url or "").partition("://")[2]
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
        host = host.lower()
        fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.text), default=None)
        return host, path, best and best.text, best.verdict if best else "allow"

    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert {r.page_id: tuple(r)[1:] for r in judge_urls(frame, rules).collect()} == {i: judge(u) for i, u in enumerate(urls)}


def test_token_ids_equal_the_library(docs, no_docs):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = decode_ids(encode_texts(docs, path), path).collect()
    encoded = [(i, model.encode(t or "", add_eos=True)) for i, t, _ in rows()]
    assert Counter((r.doc_id, tuple(r.ids), r.text) for r in found) == Counter((i, tuple(x), model.decode(x)) for i, x in encoded)
    assert encode_texts(no_docs, path).count() == 0


def test_languages(spark, docs, no_docs):
    rng = random.Random(1)
    make = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(40))
    rows_ = [(i, make("abcde" if i % 2 else "defgh"), "x" if i % 2 else "y") for i in range(200)]
    frame = spark.createDataFrame(rows_, "doc_id long, text string, lang string")
    tagger = train_tagger(frame.filter("doc_id < 100"))
    found = identify_language(frame.filter("doc_id >= 100"), tagger).collect()
    assert sum(r.lang_pred == ("x" if r.doc_id % 2 else "y") for r in found) >= 98
    odd = spark.createDataFrame([(1, None), (2, "12 !?"), (3, "")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in identify_language(odd, tagger).collect()} == {("und", 0.0)}
    assert train_tagger(no_docs).languages == [] and identify_language(no_docs, tagger).count() == 0
    assert {r.lang_pred for r in identify_language(docs, train_tagger(docs)).collect()} == {"und"}


def test_gradients_of_the_byte_network():
    tagger = ByteTagger(["a", "b", "c"], width=4)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    words, labels = np.array([[97, 98, 99], [100, 97, 97]], np.uint8), np.array([0, 2])
    grads = tagger.gradients(words, labels)
    loss = lambda: -np.log(tagger.tag(words)[np.arange(2), :, labels]).mean()
    for name, weight in tagger.weights.items():
        at = np.unravel_index(np.abs(grads[name]).argmax(), weight.shape)
        weight[at] += 1e-4
        above = loss()
        weight[at] -= 2e-4
        assert math.isclose(grads[name][at], (above - loss()) / 2e-4, rel_tol=1e-3)
        weight[at] += 1e-4


def test_top_scores(spark):
    rng = np.random.default_rng(4)
    vectors = {i: [int(x) for x in rng.integers(-9, 10, 6)] for i in range(300)} | {i: [5, 5, 5, 5, 5, 5] for i in range(300, 340)}
    frame = spark.createDataFrame([*vectors.items(), (900, None), (901, [1, None, 1, 1, 1, 1]), (None, [9] * 6)],
                                  "vec_id long, vector array<long>")
    found = defaultdict(list)
    for r in top_scores(frame.filter("vec_id % 50 = 0"), frame, k=7, block_rows=64).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    for q in range(0, 340, 50):
        scores = [(i, int(np.dot(v, vectors[q]))) for i, v in vectors.items() if i != q]
        assert found[q] == sorted(scores, key=lambda s: (-s[1], s[0]))[:7]
    assert top_scores(frame.limit(0), frame.limit(0)).count() == 0


def test_archives_round_trip(spark):
    long = "<p>é</p>" * 40
    pages = [(1, "http://a/\n", long), (5, None, long), (3, "u", long), (7, "u", "short"), (8, "u", "short"), (9, "u", None),
             (None, "u", long), (1, "http://a/", long), (10, "u", "\r\n\r\nWARC/1.1\r\n\r\n" * 9)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = archive_round_trip(frame, new_work_dir(spark, "archives"), file_bytes=600).collect()
    payload = lambda h: (h or "").encode()
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest) for r in found) == Counter(
        (i, len(payload(h)), hashlib.sha256(payload(h)).hexdigest()) for i, _, h in pages)
    copies = [r for r in found if r.payload_bytes == len(payload(long))]
    assert Counter((r.record_type, r.refers_to) for r in copies) == Counter({("response", None): 1, ("revisit", 1): 4})
    assert all(r.record_type == "response" for r in found if r not in copies)
    assert archive_round_trip(frame.limit(0), new_work_dir(spark, "archives")).count() == 0
