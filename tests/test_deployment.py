"""Deployment plans against all sets of hotspots, and patrols and action times on small cases."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from curbside.operators.patrols import deployment_plan, officer_patrols
from curbside.operators.stations import action_times

CLEAN = "created_by_id string, id string, junction_name string, created_datetime timestamp"


def test_plan_reaches_the_best_relief_of_all_sets(spark):
    draw = random.Random(5)
    officers = {"A": 3, "B": 7, "C": 12, "D": 0, "E": None}  # F is no known station
    spots = [(i, f"J{i}", draw.choice("ABCDEF")) for i in range(50)] + [(90, "x", "G"), (91, "y", "G"), (92, "z", "G")]
    relief = [(i, draw.randint(1, 6), draw.randint(0, 450) / 10) for i in range(50)] + [(90, 3, 20.0), (91, 2, 15.0), (92, 1, 10.0)]
    plan = deployment_plan(
        spark.createDataFrame(spots, "cluster_id int, top_junction string, top_police_station string"),
        spark.createDataFrame(relief, "cluster_id int, officers_required int, expected_relief_pct double"),
        spark.createDataFrame([*officers.items(), ("G", 3)], "police_station string, recommended_officers int"),
    ).toPandas()
    assert sorted(plan["cluster_id"]) == sorted(s[0] for s in spots)
    for station, rows in plan.groupby("police_station"):
        free = {**officers, "G": 3}.get(station) or 0
        items = list(zip(rows["officers_required"], rows["expected_relief_pct"]))
        sets = itertools.chain.from_iterable(itertools.combinations(items, k) for k in range(len(items) + 1))
        best = max(sum(gain for _, gain in s) for s in sets if sum(need for need, _ in s) <= free)
        covered = rows[rows["covered"]]
        assert covered["officers_required"].sum() <= free and set(rows["station_officers"]) == {free}
        assert abs(covered["expected_relief_pct"].sum() - best) < 1e-9 and (abs(rows["station_relief"] - best) < 1e-9).all()
        assert station != "G" or best == 25


def test_patrols_cross_midnight_and_end_after_an_hour(spark):
    times = ["01 09:00:00", "01 10:00:00", "01 11:00:01", "01 23:30:00", "02 00:10:00", "02 00:10:00", "03 00:00:00"]
    rows = [("7", f"r{t}", "J" if i % 2 else "No Junction", dt.datetime.fromisoformat(f"2024-01-{t}")) for i, t in enumerate(times)]
    got = officer_patrols(spark.createDataFrame(rows + rows[:2], CLEAN)).orderBy("patrol_start").collect()
    assert [(r.patrol_start.strftime("%d %H:%M"), r.patrol_end.strftime("%d %H:%M"), r.records, r.junctions) for r in got] == [
        ("01 09:00", "01 10:00", 2, 1), ("01 11:00", "01 11:00", 1, 0), ("01 23:30", "02 00:10", 2, 1), ("03 00:00", "03 00:00", 1, 0),
    ]


def test_action_times_count_open_cases(spark):
    start = dt.datetime(2024, 1, 1)
    hour = lambda h: start + dt.timedelta(hours=h)
    rows = [("S", start, hour(10)), ("S", hour(10), None), ("S", start, hour(30)), ("T", hour(30), None), ("U", hour(5), start)]
    got = action_times(spark.createDataFrame(rows, "police_station string, created_datetime timestamp, action_taken_timestamp timestamp"))
    found = {r.police_station: tuple(round(x, 9) if x is not None else None for x in r[1:]) for r in got.collect()}
    assert found == {
        "S": (3, 1, round(1 / 3, 9), 1.0, 1.0, 30.0), "T": (1, 1, 0.0, 0.0, 0.0, None), "U": (1, 0, 1.0, 1.0, 1.0, 0.0),
    }
