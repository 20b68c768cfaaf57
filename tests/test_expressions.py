"""Hand-computed cases for the column expressions and the cleaning step."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from curbside.functions.expressions import (
    parse_utc_timestamp,
    parse_violation_list,
    round_half_even,
    severity_score,
    time_bin,
)
from curbside.operators.clean import clean_violations
from curbside.sources.tables import VIOLATIONS_SCHEMA


def one(spark, col, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(col(F.col("x"))).collect()]


def test_timestamps(spark):
    got = one(spark, parse_utc_timestamp, [
        "2023-11-20 00:28:46+00", "2024-01-01 14:06:36+05:30", "2024-01-01 04:03:14.5+00",
        "03/03/2024 09:05", "NaT", "", None, "0000-00-00 00:00:00", "2024-02-30 10:00:00+00",
        "2024-01-01 04:03:14-0330",
    ])
    assert got[0] == dt.datetime(2023, 11, 20, 0, 28, 46)
    assert got[1] == dt.datetime(2024, 1, 1, 8, 36, 36)
    assert got[2] == dt.datetime(2024, 1, 1, 4, 3, 14, 500000)
    assert got[3:] == [None] * 7


def test_violation_lists(spark):
    got = one(spark, parse_violation_list, [
        '["DOUBLE PARKING","PARKING AT CORNER"]', "['A', 'B',]", '"NO PARKING"', "[]", "NO PARKING",
        "nan", "", None, '[" footpath parking "]', "[1, 2]", "['it\\'s']", "[,]",
    ])
    assert got == [
        ["DOUBLE PARKING", "PARKING AT CORNER"], ["A", "B"], ["NO PARKING"], [], [], [], [], [],
        [" footpath parking "], [], ["it's"], [],
    ]


def test_severity(spark):
    df = spark.createDataFrame(
        [(["DOUBLE PARKING", "PARKING AT CORNER"],), ([" footpath parking "],), ([],), (["PARKING\tAT CORNER"],),
         (["OTHER", "wrong parking"],)],
        "l array<string>",
    )
    got = [r[0] for r in df.select(severity_score(F.col("l"))).collect()]
    assert got == pytest.approx([3.3, 1.5, 1.0, 1.0, 2.2])


def test_round_half_even(spark):
    got = one(spark, lambda c: round_half_even(c, 1), [0.25, 0.35, 62.5, -0.25, None], "double")
    assert got == [0.2, 0.4, 62.5, -0.2, None]
    assert one(spark, lambda c: round_half_even(c, 0), [62.5, 63.5], "double") == [62.0, 64.0]


def test_time_bins(spark):
    assert one(spark, time_bin, [6, 7, 12, 13, 18, 19, 23], "int") == [0, 1, 1, 2, 2, 3, 3]


def test_clean_calendar_and_filter(spark):
    rows = [
        {"id": "A", "created_datetime": "2023-11-20 00:28:46+00", "validation_status": "approved",
         "closed_date": "2023-11-20 02:28:46+00", "violation_type": '["NO PARKING"]'},
        {"id": "B", "created_datetime": "junk", "validation_status": "approved", "closed_date": None,
         "violation_type": None},
        {"id": "C", "created_datetime": "2023-11-20 00:28:46+00", "validation_status": "Approved"},
    ]
    raw = spark.createDataFrame([tuple(r.get(f.name) for f in VIOLATIONS_SCHEMA.fields) for r in rows],
                                VIOLATIONS_SCHEMA)
    out = {r.id: r for r in clean_violations(raw).collect()}
    assert set(out) == {"A", "B"}
    a, b = out["A"], out["B"]
    assert (a.hour, a.day_of_week, a.day_num, a.week, a.month) == (0, "Monday", 0, 47, 11)
    assert a.enforcement_lag_hours == pytest.approx(2.0) and a.unactioned_violation is False
    assert (b.hour, b.date, b.week, b.created_datetime) == (None, None, 0, None)
    assert b.unactioned_violation is True and b.primary_violation == "UNKNOWN" and b.violation_severity_score == 1.0
