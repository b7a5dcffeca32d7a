"""Keeping a catalog current while game rounds arrive as a stream.

Each micro-batch is applied with ``foreachBatch`` to the snapshot left by the
previous batch, and the result is written as a new snapshot named by the batch id.
A retried batch rewrites the same snapshot from the same predecessor, so nothing
is counted twice, and the query's checkpoint lets a restarted stream continue from
the last committed batch.  The ids of applied rounds are kept in a table beside the
snapshots, so a round counts once and at any age, however late it or its copies arrive.

Within a batch, rounds are taken in (received_at, round_id) order: learned rounds
merge into their entity (creating it with counter 0), and a confirmed round adds
one only if its key exists at that moment, i.e. in the previous snapshot or created
by an earlier learned round of the batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varda.functions.text import fold_text
from varda.operators import catalog as cat

SNAPSHOT_PREFIX = "batch="
APPLIED = "applied_rounds"


def _snapshot_ids(spark: SparkSession, root: str) -> list[int]:
    """Committed snapshot ids under ``root`` (folders holding a _SUCCESS marker), via Hadoop's FS API."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(SNAPSHOT_PREFIX) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            ids.append(int(name[len(SNAPSHOT_PREFIX):]))
    return sorted(ids)


def snapshot_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"{SNAPSHOT_PREFIX}{batch_id}")


def apply_batch(previous: DataFrame, rounds: DataFrame) -> DataFrame:
    """The catalog after applying one batch of distinct rounds in arrival order."""
    keyed = rounds.withColumn("_key", fold_text(F.col(cat.NAME))).where(F.col("_key").isNotNull() & (F.col("_key") != ""))
    order = F.struct("received_at", "round_id")
    learned = keyed.where(F.col("outcome") == "learned")
    first_learned = learned.groupBy("_key").agg(F.min(order).alias("_first"))
    existing = previous.select(F.col(cat.NAME).alias("_key")).withColumn("_exists", F.lit(True))
    confirmed = (
        keyed.where(F.col("outcome") == "confirmed")
        .join(existing, "_key", "left")
        .join(first_learned, "_key", "left")
        .where(F.col("_exists") | (F.col("_first") < order))
    )
    taught = cat.upsert(previous, cat.rounds_as_rows(learned.drop("_key"), "learned"))
    counts = confirmed.groupBy(F.col("_key").alias(cat.NAME)).agg(F.count(F.lit(1)).alias("n_confirmed"))
    return cat.add_confirmations(taught, counts)


def _first_deliveries(batch: DataFrame, applied: DataFrame) -> DataFrame:
    """The earliest delivery of each round of ``batch`` that is not among the ``applied`` ids."""
    rest = [c for c in batch.columns if c not in ("round_id", "received_at")]
    first = batch.groupBy("round_id").agg(F.min(F.struct("received_at", *rest)).alias("r")).select("round_id", "r.*")
    # Only the ids that the batch repeats are kept of the long table, before the anti-join.
    repeated = applied.join(batch.select("round_id"), "round_id", "left_semi")
    return first.join(repeated, "round_id", "left_anti")


def catalog_stream(spark: SparkSession, rounds: DataFrame, start: DataFrame, root: str, checkpoint: str):
    """Starts the stream; snapshots go to ``root``/batch=<id>, the starting catalog to batch=-1."""
    ids = os.path.join(root, APPLIED)
    if not _snapshot_ids(spark, root):
        rounds_seen = spark.createDataFrame([], rounds.select("round_id").schema)
        rounds_seen.write.mode("overwrite").parquet(snapshot_path(ids, -1))
        start.write.mode("overwrite").parquet(snapshot_path(root, -1))

    def each(batch: DataFrame, batch_id: int) -> None:
        committed = [i for i in _snapshot_ids(spark, root) if i < batch_id]
        previous = spark.read.parquet(snapshot_path(root, committed[-1]))
        applied = spark.read.parquet(ids).where(F.col("batch") < batch_id).select("round_id")
        _first_deliveries(batch, applied).write.mode("overwrite").parquet(snapshot_path(ids, batch_id))
        out = apply_batch(previous, spark.read.parquet(snapshot_path(ids, batch_id)))
        out.write.mode("overwrite").parquet(snapshot_path(root, batch_id))

    return (
        rounds.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    ids = _snapshot_ids(spark, root)
    return spark.read.parquet(snapshot_path(root, ids[-1]))


def run_catalog_stream(spark: SparkSession, rounds: DataFrame, start: DataFrame, root: str, checkpoint: str,
                       max_batches: int | None = None) -> DataFrame:
    """Runs the stream until drained (or ``max_batches`` ran) and returns the latest snapshot."""
    query = catalog_stream(spark, rounds, start, root, checkpoint)
    if max_batches is None:
        query.awaitTermination()
    else:
        while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] + 1 < max_batches):
            query.awaitTermination(0.5)
        query.stop()
    return latest_snapshot(spark, root)
