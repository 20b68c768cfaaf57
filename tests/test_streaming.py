"""Streaming jobs: files landing in batches, restarts, and equality with the batch jobs."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq

from curbside.plans import jobs
from curbside.streaming import jobs as stream_jobs
from frames import diff


def land(folder: str, table, parts: range, n_parts: int) -> None:
    """Write slices of the export into the landing folder, one file per slice, in arrival order."""
    size = -(-table.num_rows // n_parts)
    for i in parts:
        pq.write_table(table.slice(i * size, size), f"{folder}/part-{i:03d}.parquet")


def test_stream_jobs_resume_and_equal_batch(spark, odd_dir):
    table = pq.read_table(f"{odd_dir}/violations.parquet")
    landing = tempfile.mkdtemp(prefix="curbside-landing-")
    batch_dir = tempfile.mkdtemp(prefix="curbside-batch-")
    shutil.copy(f"{odd_dir}/violations.parquet", f"{batch_dir}/violations.parquet")
    runs = {
        "violations_stream_ingest": stream_jobs.violations_stream_ingest,
        "streaming_daily_trend": stream_jobs.streaming_daily_trend,
        "streaming_station_running_stats": stream_jobs.streaming_station_running_stats,
        "streaming_hotspot_threshold_crossings": stream_jobs.streaming_hotspot_threshold_crossings,
        "streaming_quarantine": stream_jobs.streaming_quarantine,
        "streaming_junction_hour_counts": stream_jobs.streaming_junction_hour_counts,
    }
    land(landing, table, range(0, 2), 5)
    for f in runs.values():
        f(spark, landing, source=landing)          # first stop after two files
    land(landing, table, range(2, 5), 5)
    out = {name: f(spark, landing, source=landing).toPandas() for name, f in runs.items()}
    again = runs["violations_stream_ingest"](spark, landing, source=landing).count()   # nothing new: no duplicates
    assert again == len(out["violations_stream_ingest"])

    clean = jobs.clean_violations(spark, batch_dir)
    want_ingest = clean.select(*stream_jobs.INGEST_COLUMNS).toPandas()
    assert diff(out["violations_stream_ingest"], want_ingest) == []
    assert diff(out["streaming_daily_trend"], jobs.daily_trend(spark, batch_dir).toPandas()) == []
    q = jobs.quarantine_bad_rows(spark, batch_dir).select("id", "created_datetime", "validation_status", "reasons")
    assert diff(out["streaming_quarantine"], q.toPandas()) == []
    stats = out["streaming_station_running_stats"].set_index("police_station")
    prio = jobs.enforcement_priority(spark, batch_dir).toPandas().set_index("police_station")
    assert (stats["violations"] == prio["total_violations"].reindex(stats.index)).all()
    hourly_total = out["streaming_junction_hour_counts"]["violations"].sum()
    assert hourly_total == clean.filter("junction_name is not null and created_datetime is not null").count()


def _late_copy(table, n_recent: int):
    """Recent approved rows, and one of them re-stamped 30 days before all others (made up for the test)."""
    df = table.to_pandas()
    df = df[(df["validation_status"] == "approved") & df["junction_name"].notna()
            & df["created_datetime"].str.match(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\+00$", na=False)]
    df = df.sort_values("created_datetime").tail(n_recent)
    late = df.head(1).copy()
    late["id"] = "late-row"
    late["created_datetime"] = "2000-01-01 00:00:00+00"
    return df, late


def test_lateness_bound_drops_only_rows_behind_the_watermark(spark, sf_small):
    import pyarrow as pa

    from curbside.streaming.sinks import run_to_end

    recent, late = _late_copy(pq.read_table(f"{sf_small}/violations.parquet"), 50)
    late_hours = {}
    for lateness in (None, "2 days"):
        landing = tempfile.mkdtemp(prefix="curbside-late-")
        out, ckpt = landing + "-out", landing + "-ckpt"
        stream = stream_jobs.violation_stream(spark, landing)
        query = stream_jobs.junction_hour_counts(stream, lateness=lateness)
        pq.write_table(pa.Table.from_pandas(recent, preserve_index=False), f"{landing}/a.parquet")
        run_to_end(query, out, ckpt, mode="update")
        pq.write_table(pa.Table.from_pandas(late, preserve_index=False), f"{landing}/b.parquet")
        run_to_end(query, out, ckpt, mode="update")
        rows = spark.read.parquet(out).filter("year(window_start) = 2000").count()
        late_hours[lateness] = rows
    assert late_hours == {None: 1, "2 days": 0}


def test_stream_jobs_read_folders_and_rewritten_files(spark, odd_dir):
    """Every job equals the batch result for a table stored as a folder, and again after its only file was rewritten."""
    table = pq.read_table(f"{odd_dir}/violations.parquet")
    root = tempfile.mkdtemp(prefix="curbside-forms-")
    folder, single = f"{root}/folder", f"{root}/single"
    os.makedirs(f"{folder}/violations.parquet")
    os.makedirs(single)
    land(f"{folder}/violations.parquet", table, range(3), 3)
    pq.write_table(table.slice(0, 100), f"{single}/violations.parquet")
    assert stream_jobs.streaming_daily_trend(spark, single).agg({"violations": "sum"}).first()[0] <= 100
    pq.write_table(table, f"{single}/violations.parquet")
    jobs_by_name = [getattr(stream_jobs, name) for name in dir(stream_jobs) if name.startswith("streaming_") or name == "violations_stream_ingest"]
    assert len(jobs_by_name) == 6
    clean = jobs.clean_violations(spark, odd_dir)
    for data_dir in (folder, single):
        found = {job.__name__: job(spark, data_dir).toPandas() for job in jobs_by_name}
        assert diff(found["violations_stream_ingest"], clean.select(*stream_jobs.INGEST_COLUMNS).toPandas()) == []
        assert diff(found["streaming_daily_trend"], jobs.daily_trend(spark, odd_dir).toPandas()) == []
        quarantined = jobs.quarantine_bad_rows(spark, odd_dir).select(*found["streaming_quarantine"].columns)
        assert diff(found["streaming_quarantine"], quarantined.toPandas()) == []
        assert found["streaming_station_running_stats"]["violations"].sum() == clean.where("police_station is not null").count()
        timed = clean.where("junction_name is not null and created_datetime is not null")
        assert found["streaming_junction_hour_counts"]["violations"].sum() == timed.count()
        named = timed.where("junction_name <> 'No Junction' and latitude is not null and longitude is not null")
        assert len(found["streaming_hotspot_threshold_crossings"]) == named.groupBy("junction_name").count().where("count >= 10").count()
        passed = stream_jobs.cleaned_after_quarantine(spark, data_dir)
        assert passed.count() + quarantined.where("validation_status = 'approved'").count() == clean.count()
