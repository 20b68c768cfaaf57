"""Idempotent micro-batch sinks for Structured Streaming.

Every micro-batch is written to its own ``batch_epoch=<batch id>`` folder with
overwrite.  After a failure Spark replays the uncommitted batch with the same
id and the same data, which simply rewrites that folder, so no row is written
twice and none is lost.  Update-mode aggregates are read back as the latest
version of each key.  Every few batches their latest versions are written as a
snapshot, and readers start from the newest one, so reading costs as much as the
current table and a few batches, however long the stream has run.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

EPOCH = "batch_epoch"
#: Batches of an update-mode sink between two snapshots.
SNAPSHOT_EVERY = 10


Part = Callable[[DataFrame], DataFrame]


def epoch_writer(parts: dict[str, Part], keys: list[str] | None = None):
    """foreachBatch function writing the parts of each batch to an epoch folder of their own tables.

    With ``keys`` it also takes the snapshots of an update-mode sink.  A replayed
    batch writes its snapshot again from the one before.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        if len(parts) > 1:
            batch.persist()
        for path, part in parts.items():
            part(batch).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{EPOCH}={epoch_id}")
        if len(parts) > 1:
            batch.unpersist()
        if keys and (epoch_id + 1) % SNAPSHOT_EVERY == 0:
            for path, part in parts.items():
                latest = read_latest(batch.sparkSession, path, part(batch).schema, keys, snapshot_before=epoch_id)
                latest.write.mode("overwrite").parquet(_snapshot(path, epoch_id))

    return write


def run_to_end(
    stream: DataFrame, sink_path: str, checkpoint: str, mode: str = "append", parts: dict[str, Part] | None = None,
    keys: list[str] | None = None,
) -> StreamingQuery:
    """Process everything available now, then stop; progress is kept in ``checkpoint``.

    The whole batch goes to ``sink_path``, or each of ``parts`` (table path: its rows of a batch) to its own table.
    ``keys`` are the columns by which an update-mode sink keeps the latest version.
    """
    q = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(epoch_writer(parts or {sink_path: lambda batch: batch}, keys))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q


def _read_epochs(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    from curbside.sources.stages import exists

    full = StructType(list(schema.fields) + [StructField(EPOCH, LongType())])
    if not exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def read_appended(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows ever appended to an epoch sink."""
    return _read_epochs(spark, path, schema).drop(EPOCH)


def _snapshot(path: str, epoch_id: int) -> str:
    return f"{path.rstrip('/')}_latest/{EPOCH}={epoch_id}"


def newest_snapshot(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """Batch id of the newest complete snapshot of a sink (of an earlier batch than ``before``), None without one."""
    from curbside.sources.stages import exists, is_complete

    if not exists(spark, f"{path.rstrip('/')}_latest"):
        return None
    files = spark.read.format("text").load(f"{path.rstrip('/')}_latest").inputFiles()
    found = {int(re.search(rf"/{EPOCH}(?:=|%3D)(\d+)/", file)[1]) for file in files}
    earlier = sorted((n for n in found if before is None or n < before), reverse=True)
    return next((n for n in earlier if is_complete(spark, _snapshot(path, n))), None)


def read_latest(
    spark: SparkSession, path: str, schema: StructType, keys: list[str], snapshot_before: int | None = None
) -> DataFrame:
    """Latest version of each key in an update-mode sink: its newest snapshot and the batches since."""
    df = _read_epochs(spark, path, schema)
    known = newest_snapshot(spark, path, snapshot_before)
    if known is not None:
        stored = spark.read.schema(schema).parquet(_snapshot(path, known)).withColumn(EPOCH, F.lit(known).cast("long"))
        df = df.where(F.col(EPOCH) > known).unionByName(stored)
    values = [c for c in schema.fieldNames() if c not in keys and c != EPOCH]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(EPOCH)).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])
