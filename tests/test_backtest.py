"""Weekly backtest of the forecaster on made-up counts, its baselines computed by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from curbside.operators.evaluation import weekly_backtest

MONDAY = dt.date(2024, 1, 1)


def test_weeks_use_earlier_rows_alone(spark):
    rows = []
    for day in range(21):
        date = MONDAY + dt.timedelta(day)
        rows += [(name, date, hour, 1 + (day + hour) % n, date.weekday(), 1) for name, n in (("A", 3), ("B", 5)) for hour in (8, 9, 18)]
    rows.append(("New", MONDAY + dt.timedelta(15), 8, 4, 1, 1))
    schema = "junction_name string, date date, hour int, violations long, day_num int, month int"
    got = {r.origin: r for r in weekly_backtest(spark.createDataFrame(rows, schema), {"trees": 5}).collect()}
    assert sorted(got) == [MONDAY + dt.timedelta(7), MONDAY + dt.timedelta(14)]
    for origin, found in got.items():
        train = [r for r in rows if r[1] < origin]
        test = [r for r in rows if origin <= r[1] < origin + dt.timedelta(7)]
        mean = {name: [r[3] for r in train if r[0] == name] for name in ("A", "B", "New")}
        naive = [abs(r[3] - (sum(mean[r[0]]) / len(mean[r[0]]) if mean[r[0]] else 0)) for r in test]
        assert (found.train_rows, found.test_rows) == (len(train), len(test))
        assert found.naive_mae == pytest.approx(sum(naive) / len(naive))
        assert found.model_mae >= 0
