"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, tables folder) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents.  All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillflow.llm.exact_dedup import exact_duplicates, one_space
from tillflow.llm.jaccard_join import Similarity, similar_documents
from tillflow.llm.language import UNDETERMINED, has_letter, language_of, train_tagger
from tillflow.llm.mixing import mix_sources
from tillflow.llm.pieces import encode_texts
from tillflow.llm.queries import tokenizer_model
from tillflow.session import new_work_dir, ship_package
from tillflow.tables import read_table


def with_row_key(docs: DataFrame) -> DataFrame:
    """``(doc, text, source, row_key)``: each document whole, so that its columns clash with no
    others, and a key that orders documents by id, null last, and tells those with one id apart
    by their texts."""
    number = lambda value: value.cast("decimal(19,0)")
    rank = F.coalesce(number(F.col("doc_id")), number(F.lit("9223372036854775808")))
    digest = number(F.shiftrightunsigned(F.xxhash64("text"), 4))
    return docs.select(F.struct(*docs.columns).alias("doc"), "text", "source",
                       (rank * number(F.lit(1 << 60)) + digest).cast("decimal(38,0)").alias("row_key"))


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of no language, those without text or without a letter, and fill in the
    predicted language where ``lang`` is null.

    Where no document has a label there is no language to tell, and only the letters count."""
    ship_package(spark)
    tagger = train_tagger(docs)
    if not tagger.languages:
        return docs.filter(has_letter(F.col("text")))
    found = docs.select(F.struct(*docs.columns).alias("doc"), language_of(F.col("text"), tagger)["lang"].alias("found"))
    labelled = [F.coalesce("doc.lang", "found").alias(c) if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns]
    return found.filter(F.col("found") != UNDETERMINED).select(*labelled)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text, also where whole rows are repeated."""
    kept = exact_duplicates(docs).filter("kept").select(F.col("doc_id").alias("kept_id"), "text_sha256")
    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.sha2(one_space(F.col("text")), 256).alias("digest"))
    single = whole.join(kept, F.col("doc.doc_id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("text_sha256")))
    turn = F.row_number().over(W.partitionBy("kept_id", "text_sha256").orderBy("text_sha256"))
    return single.withColumn("turn", turn).filter("turn = 1").select("doc.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word shingles."""
    keyed = with_row_key(docs)
    groups = similar_documents(keyed, Similarity(words=5, percent=80), id_col="row_key")
    kept = groups.filter("row_key = component_id").select("row_key")
    return keyed.join(kept, "row_key", "left_semi").select("doc.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources wants it: not at all, once or twice."""
    keyed = with_row_key(docs)
    copies = mix_sources(keyed, id_col="row_key").groupBy("row_key").agg(F.max("copies").alias("copies"))
    taken = keyed.join(copies, "row_key").filter("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document taken: ``(doc_id, ids, n_tokens)``."""
    return encode_texts(docs, tokenizer_model()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language identification", known_languages),
    ("exact deduplication", without_copies),
    ("near-duplicate removal", without_near_copies),
    ("source mixing", mixed_sources),
    ("token encoding", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result to the shared checkpoint folder."""
    work = new_work_dir(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
