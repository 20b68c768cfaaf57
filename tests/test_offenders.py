"""Repeat offenders: right figures, from tasks whose number follows the number of records."""

from __future__ import annotations

from datetime import date, datetime

from curbside.operators import offenders


def test_figures_by_plate_and_tasks_by_records(spark, monkeypatch):
    day = lambda d: (date(2024, 1, d), datetime(2024, 1, d, 9))
    rows = [  # made-up vehicles
        ("ka-01 x", "a", *day(1), "J1", "North"), ("KA01X", "a", *day(1), "J1", "North"), ("KA01X", "b", *day(3), "No Junction", "South"),
        ("ka01x", "c", None, None, None, "South"), ("KA02", "d", *day(2), "J1", "North"), ("KA02", "d", *day(4), "J2", "South"),
        (None, "e", *day(2), "J1", "North"), ("--", "f", *day(2), "J1", "North"), ("KA03", "g", None, None, None, None), ("KA03", "h", None, None, None, None),
    ]
    schema = "vehicle_number string, id string, date date, created_datetime timestamp, junction_name string, police_station string"
    clean = spark.createDataFrame(rows, schema)
    want = [("KA01X", 3, 2, 1, day(1)[1], day(3)[1], "South"), ("KA03", 2, 0, 0, None, None, None)]
    assert sorted(map(tuple, offenders.repeat_offenders(clean).collect())) == want
    monkeypatch.setattr(offenders, "TASK_ROWS", 1)
    found = offenders.repeat_offenders(clean)
    assert sorted(map(tuple, found.collect())) == want and found.rdd.getNumPartitions() == len(rows) + 1
