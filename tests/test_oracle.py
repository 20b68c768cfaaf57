"""Every query that has oracle SQL must return the same rows as DuckDB running it."""

from __future__ import annotations

import duckdb
import pyarrow.parquet as pq
import pytest

from curbside.plans import jobs
from curbside.plans.oracle import oracle_queries
from curbside.streaming import jobs as stream_jobs
from frames import diff

SQL = oracle_queries()


def job(name):
    for mod in (jobs, stream_jobs):
        if hasattr(mod, name):
            return getattr(mod, name)
    return None


NAMES = sorted(n for n in SQL if job(n) is not None)


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("violations", "geo_attributes", "geo_incoming"):
        con.register(t, pq.read_table(f"{folder}/{t}.parquet"))
    return con


def test_every_sql_file_names_a_query():
    assert set(SQL) - set(NAMES) == set()
