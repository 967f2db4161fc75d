"""Exactly-once output for ``foreachBatch`` sinks on file systems.

Spark replays a micro-batch with the same id and data after a failure.  A batch's
output is first written to a staging folder and then renamed to
``<table>/batch_id=<sequence>_<run>_<batch>``; a batch of a run that has such a folder
is already committed and is skipped.  The run is the id that Spark keeps in the stream's
checkpoint folder: a restart continues it, and a new checkpoint, whose batches count from
0 again, is a new run.  Renames are atomic on HDFS and local disks.  Nothing is deleted;
a staging folder left by a crashed attempt is simply never renamed.  A table has one
writer at a time.

A table of changes (:func:`commit_changes`) keeps one row per key, such as the running totals
of customers: a batch writes only the keys that it changed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# In a table of changes, each so-many-th commit holds all keys, so that reads stay short.
WHOLE_EVERY = 20


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def stream_run(spark: SparkSession, checkpoint: str) -> str:
    """The id of the stream that owns a checkpoint folder; it survives restarts."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def commits(spark: SparkSession, table: str) -> list[str]:
    """Folder names of the committed batches of a table, oldest first."""
    if not path_exists(spark, table):
        return []
    fs, p = _fs(spark, table)
    names = [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]
    return sorted(n for n in names if n.startswith("batch_id="))


def run_of(commit: str) -> str:
    """The run that wrote a committed batch, given its folder."""
    return commit.split("_")[-2]


def commit_batch(df: DataFrame, table: str, batch_id: int, run: str = "single",
                 key: list[str] | None = None) -> bool:
    """Write ``df`` as batch ``batch_id`` of ``run`` unless the table has that batch.

    With ``key``, rows that another run has already written are left out, so a stream
    that starts over under a new checkpoint adds what is new and repeats nothing.
    Returns True when it wrote."""
    spark = df.sparkSession
    done = commits(spark, table)
    suffix = f"_{run}_{batch_id}"
    if any(name.endswith(suffix) for name in done):
        return False
    others = [f"{table}/{name}" for name in done if run_of(name) != run]
    if key and others:
        df = df.join(spark.read.parquet(*others).select(*key).distinct(), key, "left_anti").select(*df.columns)
    sequence = int(done[-1].split("=")[1].split("_")[0]) + 1 if done else 0
    staging = f"{table}/_staging/{batch_id}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, f"{table}/batch_id={sequence:012d}{suffix}")
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not commit batch {batch_id} of {table}")
    return True


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """All committed batches of a table (staging folders are not read)."""
    return spark.read.option("basePath", table).parquet(f"{table}/batch_id=*")


def _commits_before(spark: SparkSession, table: str, batch: tuple[str, int] | None) -> list[str]:
    """Commits of a table without that of ``batch`` (run, batch id), which may be replayed."""
    done = commits(spark, table)
    return done if batch is None else [name for name in done if not name.endswith(f"_{batch[0]}_{batch[1]}")]


def read_newest(spark: SparkSession, table: str, before: tuple[str, int] | None = None) -> DataFrame | None:
    """The batch committed last, for tables whose batches are whole versions; or None.
    ``before`` names a batch (run, batch id) that is left out."""
    done = _commits_before(spark, table, before)
    return spark.read.parquet(f"{table}/{done[-1]}") if done else None


def read_changes(spark: SparkSession, table: str, key: list[str],
                 before: tuple[str, int] | None = None) -> DataFrame | None:
    """The current row of every key of a table of changes; or None.  ``before`` names a batch
    (run, batch id) that is left out, so a replayed batch finds what it found at first."""
    done = _commits_before(spark, table, before)
    if not done:
        return None
    recent = done[(len(done) - 1) // WHOLE_EVERY * WHOLE_EVERY:]
    rows = spark.read.option("basePath", table).parquet(*[f"{table}/{name}" for name in recent])
    if len(recent) == 1:
        return rows.drop("batch_id")
    others = [c for c in rows.columns if c not in [*key, "batch_id"]]
    newest = rows.groupBy(*key).agg(F.max_by(F.struct(*others), "batch_id").alias("_row"))
    return newest.select(*key, *[F.col(f"_row.{c}").alias(c) for c in others])


def commit_changes(changed: DataFrame, table: str, key: list[str], batch_id: int, run: str = "single") -> bool:
    """Write the new rows of the keys that a batch changed, one row per key, unless the table
    has that batch."""
    spark = changed.sparkSession
    if len(commits(spark, table)) % WHOLE_EVERY == 0:
        current = read_changes(spark, table, key, (run, batch_id))
        if current is not None:
            changed = changed.unionByName(current.join(changed.select(*key), key, "left_anti"))
    return commit_batch(changed, table, batch_id, run)
