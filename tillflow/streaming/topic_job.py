"""The training feature job from topic to topic.

Framed Avro lines come in, framed Avro feature messages go out.  Lines that cannot be used are
kept in a quarantine table with the reason, or end the job if it is told so.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators.clean import MESSAGE_KEY
from tillflow.operators.features import FEATURE_COLUMNS
from tillflow.plans.training import FlowOptions, TrainingFlow
from tillflow.session import ship_package
from tillflow.sources.avro import avro_decoder, encode_avro
from tillflow.sources.topic import MESSAGE_SCHEMA, body, frame, magic_byte, schema_id
from tillflow.streaming.commit import commit_batch, read_batches
from tillflow.streaming.jobs import (StreamOptions, advance_training_flow, file_topic_stream,
                                     start_on_new_messages)

LINE_FIELDS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
LINE_RECORD = ", ".join(f"{name} string" for name in LINE_FIELDS)
# Feature messages carry InvoiceDate in epoch milliseconds.
FEATURE_RECORD = ("CustomerID string, Count long, InvoiceDate long, Min double, Max double, Mean double, "
                  "Sum double, categ_0 double, categ_1 double, categ_2 double, categ_3 double, "
                  "categ_4 double, QuantityCanceled int, Churn int")


class BadLineError(RuntimeError):
    """A line that the job could not use, when it was told to stop at one."""


@dataclass(frozen=True)
class TopicJob:
    """Where the job reads and writes, and the ids its schemas are registered under.

    ``features`` and ``quarantine`` are tables of committed batches, ``state`` holds what the
    job keeps of earlier lines.  With ``fail_on_bad_line`` a frame or line that would go to
    quarantine ends the job instead, before anything of its batch is written."""

    features: str
    quarantine: str
    state: str
    line_schema_id: int = 2
    feature_schema_id: int = 1
    topic: str = "customer_features"
    partitions: int = 3
    fail_on_bad_line: bool = False
    flow: FlowOptions = field(default_factory=FlowOptions)


def decode_lines(messages: DataFrame, line_schema_id: int) -> DataFrame:
    """One row per message: its coordinates, ``ingest_ts``, the eight text cells of the line, and
    ``reason`` where the frame could not be read."""
    record = F.when((magic_byte(F.col("value")) == F.unhex(F.lit("00"))) & (schema_id(F.col("value")) == line_schema_id),
                    body(F.col("value")))
    read = messages.select(F.col("partition").alias("topic_partition"), F.col("offset").alias("topic_offset"),
                           F.col("timestamp").alias("ingest_ts"), "value",
                           avro_decoder(LINE_RECORD)(record).alias("line"))
    reason = (F.when(F.col("line").isNotNull(), F.lit(None))
              .when(F.coalesce(magic_byte(F.col("value")) != F.unhex(F.lit("00")), F.lit(True)), "bad_magic_byte")
              .when(F.coalesce(schema_id(F.col("value")) != line_schema_id, F.lit(True)), "unknown_schema_id")
              .otherwise("undecodable_body"))
    return read.select(*MESSAGE_KEY, "ingest_ts", "line.*", reason.alias("reason"))


def feature_messages(changelog: DataFrame, job: TopicJob) -> DataFrame:
    """Feature rows as messages: the key is the customer, and decides the partition."""
    fields = [F.unix_millis(c).alias(c) if c == "InvoiceDate" else F.col(c) for c in FEATURE_COLUMNS]
    key = F.encode("CustomerID", "UTF-8")
    return changelog.select(
        key.alias("key"), frame(encode_avro(*fields), job.feature_schema_id).alias("value"), F.lit(job.topic).alias("topic"),
        F.pmod(F.xxhash64(key), F.lit(job.partitions)).cast("int").alias("partition"))


def start_topic_feature_job(spark: SparkSession, source: str, categories: DataFrame, job: TopicJob, checkpoint: str,
                            options: StreamOptions = StreamOptions()) -> StreamingQuery:
    """Run the training flow on the topic at ``source``, from its first message on.

    Every accepted line gives one feature message, whatever the micro-batches and restarts."""
    ship_package(spark)
    messages = file_topic_stream(spark, source, MESSAGE_SCHEMA, options)
    lines = messages.withColumn("topic_partition", F.col("partition")).withColumn("topic_offset", F.col("offset"))

    def process(batch: DataFrame, batch_id: int, run: str) -> None:
        decoded = decode_lines(batch, job.line_schema_id).persist()

        def write(done: TrainingFlow) -> None:
            bad = decoded.filter("reason IS NOT NULL").select(*MESSAGE_KEY, "reason").unionByName(done.quarantine)
            if job.fail_on_bad_line:
                first = bad.orderBy(*MESSAGE_KEY).first()
                if first:
                    raise BadLineError(f"message {first['topic_partition']}/{first['topic_offset']}: {first['reason']}")
            commit_batch(feature_messages(done.changelog, job), job.features, batch_id, run, ["key", "value"])
            commit_batch(bad, job.quarantine, batch_id, run, [*MESSAGE_KEY, "reason"])
        advance_training_flow(decoded.filter("reason IS NULL").drop("reason"), categories, job.state, batch_id, run,
                              write, job.flow)
        decoded.unpersist()
    return start_on_new_messages(lines, process, job.state, checkpoint, options, "topic_feature_job")


def read_feature_topic(spark: SparkSession, topic: str) -> DataFrame:
    """The feature messages of a topic table, decoded, with their bytes in ``value``."""
    ship_package(spark)
    record = avro_decoder(FEATURE_RECORD)(body(F.col("value")))
    read = read_batches(spark, topic).select("value", record.alias("row"))
    return read.select(*[F.timestamp_millis("row.InvoiceDate").alias(c) if c == "InvoiceDate" else f"row.{c}"
                         for c in FEATURE_COLUMNS], "value")
