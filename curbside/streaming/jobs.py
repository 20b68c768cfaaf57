"""Streaming jobs over the violation export.

The export folder is read as a file stream with the declared schema; each
micro-batch is cleaned exactly like the batch job.  Aggregates keep their
state in the checkpoint (so a restart neither loses nor double-counts rows)
and carry no watermark, because no record may be dropped for arriving late.
Results land in idempotent epoch sinks (``curbside.streaming.sinks``).

Each job takes (spark, data_dir) and returns the sink's current content after
processing everything available; stream and checkpoint folders live in the
stage store, so calling the job again resumes from the committed offsets.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from curbside.functions.expressions import wall_clock
from curbside.operators.clean import NO_JUNCTION, clean_violations
from curbside.operators.quality import split_quarantine
from curbside.sources.stages import stage_root
from curbside.sources.tables import VIOLATIONS_SCHEMA
from curbside.streaming.sinks import read_appended, read_latest, run_to_end

HOTSPOT_THRESHOLD = 10

INGEST_COLUMNS = [
    "id", "created_datetime", "junction_name", "police_station", "hour", "date",
    "violation_severity_score", "unactioned_violation",
]


def violation_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Parquet export files landing in ``folder`` (optionally matching ``file_glob``) as a stream.

    The schema is declared, and each new file is picked up once; the set of
    files already processed is part of the checkpoint.
    """
    r = spark.readStream.schema(VIOLATIONS_SCHEMA)
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(folder)


def _table_file(spark: SparkSession, data_dir: str) -> tuple[str, str] | None:
    """(name, state) of the violations table if it is a single file, None if it is a folder of files."""
    table = f"{data_dir.rstrip('/')}/violations.parquet"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table)
    first = files.select("path", "length", F.unix_micros("modificationTime").alias("changed")).first()
    if first is None or not first["path"].endswith("/violations.parquet"):
        return None
    return "violations.parquet", f"{first['length']}-{first['changed']}"


def _source(spark: SparkSession, data_dir: str, source: str | None) -> DataFrame:
    """The stream of an explicit landing folder, else of the violations table of ``data_dir``, be it a file or a folder."""
    if source:
        return violation_stream(spark, source)
    if file := _table_file(spark, data_dir):
        return violation_stream(spark, data_dir.rstrip("/"), file_glob=file[0])
    return violation_stream(spark, f"{data_dir.rstrip('/')}/violations.parquet")


def _locations(spark: SparkSession, data_dir: str, name: str, source: str | None = None) -> tuple[str, str]:
    """Table and checkpoint folders of a job over one source; a later session finds the same ones.

    Spark remembers files by name, so a table that is a single file starts anew when that file is rewritten.
    """
    file = None if source else _table_file(spark, data_dir)
    state = f"@{file[1]}" if file else ""
    key = hashlib.sha1(((source or data_dir).rstrip("/") + state).encode()).hexdigest()[:16]
    folder = f"{stage_root(spark)}/streams/{key}/{name}"
    return f"{folder}/table", f"{folder}/checkpoint"


def ingest_clean(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Append each arriving batch's approved, cleaned rows to the clean table."""
    run_to_end(clean_violations(stream), sink, checkpoint)


def violations_stream_ingest(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Keep the clean table current from the violation stream (append, exactly once)."""
    sink, ckpt = _locations(spark, data_dir, "clean", source)
    stream = _source(spark, data_dir, source)
    ingest_clean(stream, sink, ckpt)
    schema = clean_violations(spark.createDataFrame([], VIOLATIONS_SCHEMA)).schema
    return read_appended(spark, sink, schema).select(*INGEST_COLUMNS)


def _bounded(c: DataFrame, lateness: str | None) -> DataFrame:
    """Event-time watermark on the creation time when a lateness bound is given.

    Without one every window stays open, so no late row is ever dropped but
    state grows with the number of windows seen; with one (e.g. "2 days")
    Spark drops a window's state once the watermark passes it.
    """
    return c.withWatermark("created_datetime", lateness) if lateness else c


def junction_hour_counts(stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """Violations per junction and event-time hour; see ``_bounded`` for ``lateness``."""
    c = clean_violations(stream).filter(F.col("junction_name").isNotNull() & F.col("created_datetime").isNotNull())
    c = _bounded(c, lateness)
    g = c.groupBy("junction_name", F.window("created_datetime", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("violations")
    )
    return g.select("junction_name", F.col("w.start").alias("window_start"), F.col("violations").cast("long"))


def streaming_junction_hour_counts(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Hourly counts per junction from event-time windows, late rows included."""
    sink, ckpt = _locations(spark, data_dir, "junction_hour", source)
    run_to_end(junction_hour_counts(_source(spark, data_dir, source)), sink, ckpt, mode="update", keys=["junction_name", "window_start"])
    schema = StructType([
        StructField("junction_name", StringType()), StructField("window_start", TimestampType()),
        StructField("violations", LongType()),
    ])
    return read_latest(spark, sink, schema, ["junction_name", "window_start"])


def station_running_stats(stream: DataFrame) -> DataFrame:
    c = clean_violations(stream).filter(F.col("police_station").isNotNull())
    lag = F.col("enforcement_lag_hours")
    return c.groupBy("police_station").agg(
        F.count(F.lit(1)).cast("long").alias("violations"),
        F.count_if(F.col("unactioned_violation")).cast("long").alias("unactioned"),
        F.coalesce(F.sum(lag), F.lit(0.0)).alias("lag_sum"),
        F.count(lag).cast("long").alias("lag_count"),
    )


def streaming_station_running_stats(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Running caseload totals per station (update mode, upserted)."""
    sink, ckpt = _locations(spark, data_dir, "station_stats", source)
    run_to_end(station_running_stats(_source(spark, data_dir, source)), sink, ckpt, mode="update", keys=["police_station"])
    schema = StructType([
        StructField("police_station", StringType()), StructField("violations", LongType()),
        StructField("unactioned", LongType()), StructField("lag_sum", DoubleType()),
        StructField("lag_count", LongType()),
    ])
    out = read_latest(spark, sink, schema, ["police_station"])
    return out.withColumn(
        "avg_lag_hours", F.when(F.col("lag_count") > 0, F.col("lag_sum") / F.col("lag_count"))
    )


def daily_counts(stream: DataFrame, lateness: str | None = None) -> DataFrame:
    """Violations per event-time day; see ``_bounded`` for ``lateness``."""
    c = _bounded(clean_violations(stream).filter(F.col("created_datetime").isNotNull()), lateness)
    g = c.groupBy(F.window("created_datetime", "1 day").alias("w")).agg(F.count(F.lit(1)).alias("violations"))
    return g.select(wall_clock(F.col("w.start")).cast("date").alias("date"), F.col("violations").cast("long"))


def streaming_daily_trend(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Daily approved counts from one-day event-time windows, late rows in their own day."""
    sink, ckpt = _locations(spark, data_dir, "daily", source)
    run_to_end(daily_counts(_source(spark, data_dir, source)), sink, ckpt, mode="update", keys=["date"])
    schema = StructType([StructField("date", DateType()),
                         StructField("violations", LongType())])
    return read_latest(spark, sink, schema, ["date"])


_CROSS_OUT = StructType([
    StructField("junction_name", StringType()), StructField("crossed_at", TimestampType()),
    StructField("total_rows", LongType()),
])
_CROSS_STATE = StructType([StructField("earliest", ArrayType(LongType())), StructField("total", LongType())])


_PARTIAL = StructType([
    StructField("junction_name", StringType()), StructField("created_datetime", TimestampType()),
    StructField("n", LongType()),
])


def threshold_crossings(stream: DataFrame, k: int = HOTSPOT_THRESHOLD) -> DataFrame:
    """Per named junction, its k-th earliest located violation once it has k of them.

    Each input partition first reduces its rows to at most k per junction (the
    earliest ones, carrying the row count), so a busy junction ships k rows
    per task to the state shuffle instead of all of its rows.  State per
    junction is bounded: the k earliest creation times and a count.  The
    functions are defined here so they ship to workers by value.
    """

    def _k_earliest(df: pd.DataFrame, k: int) -> pd.DataFrame:
        """Per junction: its k earliest rows, with the junction's summed ``n`` on the first and 0 on the rest."""
        df = df.sort_values(["junction_name", "created_datetime"], kind="stable")
        totals = df.groupby("junction_name", sort=False)["n"].sum()
        top = df.groupby("junction_name", sort=False).head(k).copy()
        first = ~top["junction_name"].duplicated()
        top["n"] = 0
        top.loc[first, "n"] = top.loc[first, "junction_name"].map(totals).to_numpy()
        return top

    def reduce_partition(batches):
        acc = None
        for b in batches:
            b = b.assign(n=1)
            acc = _k_earliest(b if acc is None else pd.concat([acc, b], ignore_index=True), k)
        if acc is not None and len(acc):
            yield acc[["junction_name", "created_datetime", "n"]]

    def track(key, batches, state: GroupState):
        """Keep a junction's k earliest creation times and its row count (bounded state)."""
        (name,) = key
        if state.exists:
            kept, total = list(state.get[0]), state.get[1]
        else:
            kept, total = [], 0
        for b in batches:
            total += int(b["n"].sum())
            kept += b["created_datetime"].astype("datetime64[us]").astype("int64").tolist()
        kept = sorted(kept)[:k]
        state.update((kept, int(total)))
        if total >= k:
            yield pd.DataFrame({"junction_name": [name], "crossed_at": pd.to_datetime([kept[k - 1]], unit="us"),
                                "total_rows": [int(total)]})

    c = clean_violations(stream).filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("created_datetime").isNotNull()
        & F.col("junction_name").isNotNull() & (F.col("junction_name") != NO_JUNCTION)
    ).select("junction_name", "created_datetime")
    partial = c.mapInPandas(reduce_partition, _PARTIAL)
    return partial.groupBy("junction_name").applyInPandasWithState(
        track, _CROSS_OUT, _CROSS_STATE, "update", GroupStateTimeout.NoTimeout
    )


def streaming_hotspot_threshold_crossings(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """When each named junction reached ten located violations (the 10th earliest creation time)."""
    sink, ckpt = _locations(spark, data_dir, "crossings", source)
    run_to_end(threshold_crossings(_source(spark, data_dir, source)), sink, ckpt, mode="update", keys=["junction_name"])
    return read_latest(spark, sink, _CROSS_OUT, ["junction_name"])


_QUARANTINE_SCHEMA = StructType([
    StructField("id", StringType()), StructField("created_datetime", StringType()),
    StructField("validation_status", StringType()),
    StructField("reasons", ArrayType(StringType())),
])


def streaming_quarantine(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Split the stream in one pass: quarantined rows (with reasons) to their table, valid rows to the one cleaning reads."""
    sink, progress = _locations(spark, data_dir, "quarantine", source)
    shown = ["id", "created_datetime", "validation_status", "reasons"]
    parts = {sink: lambda rows: split_quarantine(rows)[0].select(*shown), _passed(sink): lambda rows: split_quarantine(rows)[1]}
    run_to_end(_source(spark, data_dir, source), sink, progress, parts=parts)
    return read_appended(spark, sink, _QUARANTINE_SCHEMA)


def _passed(sink: str) -> str:
    return f"{sink}_passed"


def cleaned_after_quarantine(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """The clean table of the rows that the quarantine has let pass so far."""
    sink, _ = _locations(spark, data_dir, "quarantine", source)
    return clean_violations(read_appended(spark, _passed(sink), VIOLATIONS_SCHEMA))
