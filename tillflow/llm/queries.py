"""Corpus jobs over a folder of tables: one function of (spark, tables folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.exact_dedup import exact_duplicates
from tillflow.llm.jaccard_join import Similarity, similar_documents
from tillflow.llm.language import identify_language, train_tagger
from tillflow.llm.mixing import mix_sources
from tillflow.llm.ngram_model import score_texts
from tillflow.llm.packing import pack_documents
from tillflow.llm.passages import repeated_passages
from tillflow.llm.pieces import decode_ids, encode_texts
from tillflow.llm.source_audit import audit_sources
from tillflow.llm.top_scores import top_scores
from tillflow.llm.url_rules import UrlRule, judge_urls
from tillflow.llm.warc import archive_round_trip
from tillflow.session import new_work_dir
from tillflow.tables import read_table

URL_RULES = [
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
]


def id_remainder(divisor: int) -> Column:
    """Remainder of the checksum of a document's id, which deals documents into folds."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the longest rule that fits, for every page's URL."""
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have equal texts, and which of them stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives hold of each page once written, normalised and read back."""
    records = archive_round_trip(read_table(spark, tables_dir, "pages"), new_work_dir(spark, "archives"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def tokenizer_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the decoded text."""
    model = tokenizer_model()
    decoded = decode_ids(encode_texts(read_table(spark, tables_dir, "documents"), model), model)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two of three folds."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(id_remainder(3) == 1, F.lit(False))
    tagger = train_tagger(docs.filter(~held_out))
    found = identify_language(docs, tagger)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(read_table(spark, tables_dir, "documents"), Similarity(words=3, percent=90))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mix_sources(read_table(spark, tables_dir, "documents"), weights=(5, 2, 1), share=1.5, most=2) \
        .select("doc_id", "size", "source_size", "target", "taken", "copies")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best partners of every hundredth embedding, by integer inner product."""
    rows = read_table(spark, tables_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = rows.filter(finite).select("vec_id", scaled.alias("vector"))
    return top_scores(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def removed_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of documents that an earlier document already has, with their offsets."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model learnt from six of seven folds."""
    scored = score_texts(read_table(spark, tables_dir, "documents"), learn=id_remainder(7) != 2)
    return scored.select("doc_id", F.coalesce(id_remainder(7) == 2, F.lit(False)).alias("held_out"), "n_tokens",
                         "n_known", "train_tokens", "base_score", "score")


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies once all are packed into sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_word_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language differ in the words they use."""
    return audit_sources(read_table(spark, tables_dir, "documents"))
