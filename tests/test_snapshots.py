"""Snapshots of update-mode sinks keep reads short and change no result."""

from __future__ import annotations

import pyarrow.parquet as pq

from curbside.streaming import sinks
from frames import diff


def test_reads_start_from_the_newest_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "SNAPSHOT_EVERY", 2)
    landing, sink, progress = (str(tmp_path / name) for name in ("landing", "sink", "progress"))
    rows = []
    for batch in range(5):
        rows += [(f"k{batch}", 1), ("all", 1)]
        new = spark.createDataFrame(rows[-2:], "k string, v long")
        new.coalesce(1).write.mode("append").parquet(landing)
        counts = spark.readStream.schema(new.schema).parquet(landing).groupBy("k").agg({"v": "sum"}).toDF("k", "n")
        sinks.run_to_end(counts, sink, progress, mode="update", keys=["k"])
    want = spark.createDataFrame(rows, "k string, v long").groupBy("k").agg({"v": "sum"}).toDF("k", "n").toPandas()
    schema = counts.schema
    assert diff(sinks.read_latest(spark, sink, schema, ["k"]).toPandas(), want) == []
    assert sinks.newest_snapshot(spark, sink) == 3 and sinks.newest_snapshot(spark, sink, before=3) == 1
    # A wrong value put into a batch that a snapshot covers must not be seen any more.
    spark.createDataFrame([("k0", 99)], schema).write.mode("overwrite").parquet(f"{sink}/{sinks.EPOCH}=0")
    assert diff(sinks.read_latest(spark, sink, schema, ["k"]).toPandas(), want) == []
    assert pq.read_table(f"{sink}_latest/{sinks.EPOCH}=3").num_rows == 5
