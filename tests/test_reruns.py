"""Stored stages follow their input, and cleaning does not depend on the session."""

from __future__ import annotations

import ast
import datetime as dt
import json
import os
import subprocess
import sys

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from curbside.functions.expressions import parse_utc_timestamp, parse_violation_list, wall_clock
from curbside.operators.alerts import predictive_alerts
from curbside.plans import jobs
from curbside.sources.tables import VIOLATIONS_SCHEMA, read_geo_json
from curbside.streaming import jobs as stream_jobs


def test_grown_input_is_read_again_and_unchanged_input_is_not(spark, odd_dir, tmp_path):
    table = pq.read_table(f"{odd_dir}/violations.parquet")
    for name in ("geo_attributes", "geo_incoming"):
        pq.write_table(pq.read_table(f"{odd_dir}/{name}.parquet"), tmp_path / f"{name}.parquet")
    pq.write_table(table.slice(0, table.num_rows // 3), tmp_path / "violations.parquet")
    before = jobs.clean_violations(spark, str(tmp_path))
    n, files = before.count(), before.inputFiles()
    assert jobs.clean_violations(spark, str(tmp_path)).inputFiles() == files
    pq.write_table(table, tmp_path / "violations.parquet")
    after = jobs.clean_violations(spark, str(tmp_path))
    assert after.count() > n
    want = pa.compute.sum(pa.compute.equal(table["validation_status"], "approved")).as_py()
    assert after.count() == want


SESSION = """
import sys
from pyspark.sql import SparkSession
from curbside.plans import jobs
from curbside.streaming import jobs as stream_jobs
shared, data = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", shared)
         .config("spark.curbside.run", "nightly").config("spark.sql.shuffle.partitions", "2").getOrCreate())
stages = sorted(jobs.clean_violations(spark, data).inputFiles())
print("RESULT", hash(tuple(stages)), stream_jobs.violations_stream_ingest(spark, data).count())
"""


def test_a_new_session_finds_stages_and_streams(odd_dir, tmp_path):
    def session() -> str:
        run = subprocess.run(
            [sys.executable, "-c", SESSION, str(tmp_path), odd_dir], capture_output=True, text=True,
            env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path), "PYTHONHASHSEED": "0"},
        )
        return next((line for line in run.stdout.splitlines() if line.startswith("RESULT")), run.stderr[-2000:])

    first = session()
    assert first.startswith("RESULT") and session() == first


def test_list_escapes_are_python_s(spark):
    # Escapes written for the test.
    texts = [r"""['A\tB', "caf\xe9 \u00e9 \U0001F600 \101 \q \\n it\'s"]""", r"['x\ny\r']", "['plain']"]
    got = spark.createDataFrame([(t,) for t in texts], "c string").select(parse_violation_list("c")).collect()
    assert [r[0] for r in got] == [ast.literal_eval(t.replace(r"\q", r"\\q")) for t in texts]


def test_calendar_ignores_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        t = spark.createDataFrame([("2024-01-31 20:53:00+00",)], "c string").select(parse_utc_timestamp("c").alias("t"))
        clocks = [wall_clock(F.col("t"), tz) for tz in ("UTC", "Asia/Kolkata")]
        row = t.select(*(f(c) for c in clocks for f in (F.hour, F.to_date))).first()
        assert tuple(row) == (20, dt.date(2024, 1, 31), 2, dt.date(2024, 2, 1))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_no_forecast_gives_no_alerts(spark):
    thresholds = spark.createDataFrame([("A", 1.0)], "junction_name string, alert_threshold double")
    got = predictive_alerts(None, thresholds)
    assert got.count() == 0 and got.columns[0] == "junction_name" and got.columns[-1] == "severity"


def test_crossings_with_fractional_seconds(spark, tmp_path):
    names = [f.name for f in VIOLATIONS_SCHEMA]
    rows = [
        dict.fromkeys(names) | {
            "id": f"PV{i}", "latitude": 12.9, "longitude": 77.6, "validation_status": "approved", "junction_name": "J",
            "created_datetime": f"2024-01-01 10:00:{i:02d}{'.250' if i % 2 else ''}+00",
        }
        for i in range(24)
    ]
    for part, cut in enumerate((rows[12:], rows[:12])):
        landed = str(tmp_path / "landing")
        spark.createDataFrame([tuple(r[n] for n in names) for r in cut], VIOLATIONS_SCHEMA).coalesce(1).write.mode("append").parquet(landed)
        got = stream_jobs.streaming_hotspot_threshold_crossings(spark, landed, source=landed).collect()
        assert [r.total_rows for r in got] == [12 * (part + 1)]
    assert got[0].crossed_at == dt.datetime(2024, 1, 1, 10, 0, 9, 250000)


def test_road_lookup_from_json(spark, tmp_path):
    document = {"12.975_77.579": {"road_class": "local", "nearby_poi_type": "none", "poi_distance_m": 500}}
    (tmp_path / "geo.json").write_text(json.dumps(document, indent=2))
    row = read_geo_json(spark, str(tmp_path / "geo.json")).first()
    assert tuple(row) == ("12.975_77.579", 129750, 775790, "local", "none", 500.0)
    assert read_geo_json(spark, str(tmp_path / "absent.json")).count() == 0
