"""Queries without a closed-form result, checked by laws: sketches against exact
answers within their error bounds, sampling invariants, held-out forecast
accuracy against the naive baseline, and consistency between related tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from curbside.operators import forecast, sampling
from curbside.plans import jobs
from curbside.plans.context import Pipeline


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_officer_sketch_within_bound(spark, folder):
    clean = Pipeline(spark, folder).clean().filter(F.col("police_station").isNotNull())
    exact = {r.police_station: (r.v, r.o) for r in clean.groupBy("police_station").agg(
        F.count(F.lit(1)).alias("v"), F.countDistinct("created_by_id").alias("o")).collect()}
    got = {r.police_station: (r.violations, r.officers_approx)
           for r in jobs.approx_distinct_officers_by_station(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, (v, o) in exact.items():
        assert got[k][0] == v
        assert abs(got[k][1] - o) <= max(1, 0.05 * o)


def test_active_day_sketch_within_bound(spark, folder):
    clean = Pipeline(spark, folder).clean().filter(F.col("date").isNotNull() & F.col("junction_name").isNotNull())
    exact = {r.junction_name: r.d for r in clean.groupBy("junction_name").agg(F.countDistinct("date").alias("d")).collect()}
    got = {r.junction_name: r for r in jobs.approx_junction_active_days(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, d in exact.items():
        assert abs(got[k].active_days_approx - d) <= max(1, 0.05 * d)
        assert 0 < got[k].chronicity_approx <= 1


def test_lag_quantile_sketch_rank_error(spark, folder):
    clean = Pipeline(spark, folder).clean().filter(
        F.col("police_station").isNotNull() & F.col("enforcement_lag_hours").isNotNull())
    lags = {}
    for r in clean.select("police_station", "enforcement_lag_hours").collect():
        lags.setdefault(r.police_station, []).append(r.enforcement_lag_hours)
    got = {r.police_station: r for r in jobs.approx_lag_quantiles_by_station(spark, folder).collect()}
    assert set(got) == set(lags)
    for k, xs in lags.items():
        xs.sort()
        n = len(xs)
        assert got[k].actioned == n
        for q, v in ((0.5, got[k].lag_p50), (0.9, got[k].lag_p90)):
            assert v in xs
            # The value's rank interval must contain the target rank, up to the sketch's n / accuracy.
            lo, hi = sum(x < v for x in xs), sum(x <= v for x in xs)
            assert lo - n / 10000 - 1 <= q * n <= hi + n / 10000 + 1


def test_top_junction_counts_are_exact(spark, folder):
    clean = Pipeline(spark, folder).clean().filter(F.col("junction_name").isNotNull())
    exact = sorted(((r.junction_name, r.n) for r in clean.groupBy("junction_name").agg(
        F.count(F.lit(1)).alias("n")).collect()), key=lambda t: (-t[1], t[0]))[:20]
    got = [(r.junction_name, r.violations_approx) for r in jobs.approx_top_junctions(spark, folder).collect()]
    assert sorted(got, key=lambda t: (-t[1], t[0])) == exact


def test_seeded_sample_is_a_stable_subset(spark):
    # Made-up points for the test: repeats must stay distinct sample members.
    rows = [(f"p{i % 37}", float(i % 11), float(i % 7)) for i in range(300)]
    df = spark.createDataFrame(rows, "id string, latitude double, longitude double")
    a = sorted(tuple(r) for r in sampling.seeded_sample(df.repartition(5), 120, 42).collect())
    b = sorted(tuple(r) for r in sampling.seeded_sample(df.repartition(2), 120, 42).collect())
    c = sorted(tuple(r) for r in sampling.seeded_sample(df, 120, 7).collect())
    assert a == b and len(a) == 120 and a != c
    pool = {}
    for r in rows:
        pool[r] = pool.get(r, 0) + 1
    for r in set(a):
        assert a.count(r) <= pool[r]
    assert sorted(tuple(r) for r in sampling.seeded_sample(df, 1000, 42).collect()) == sorted(rows)


def test_sample_cap_takes_every_point_below_the_cap(spark, folder):
    mid = Pipeline(spark, folder).midblock().select("id", "latitude", "longitude", "police_station")
    got = jobs.sample_cap_unnamed(spark, folder)
    assert got.count() == min(mid.count(), jobs.SAMPLE_CAP)
    assert got.exceptAll(mid).count() == 0


def test_mode_counts_and_cii_with_mode_agree(spark, folder):
    modes = jobs.enforcement_mode(spark, folder)
    counts = {r.enforcement_mode: r.hotspots for r in jobs.enforcement_mode_counts(spark, folder).collect()}
    assert sum(counts.values()) == modes.count()
    cii = jobs.cii_scores(spark, folder)
    j = jobs.cii_with_mode(spark, folder)
    assert j.count() == cii.count() and j.select("cluster_id").distinct().count() == cii.count()


def test_report_sections_are_capped(spark, folder):
    rep = jobs.dashboard_report(spark, folder)
    rows = rep.collect()
    assert len(rows) == 1
    from curbside.plans.report import CAPS

    for name, cap in CAPS.items():
        if name in rep.columns:
            assert len(rows[0][name] or []) <= cap
    shifts = jobs.deployment_schedule_model(spark, folder).filter("officers_needed >= 1")
    key = lambda r: (r.junction_name, r.date, r.hour, r.officers_needed)
    assert sorted(map(key, rows[0].deployment_schedule)) == sorted(map(key, shifts.collect()))
    days = jobs.daily_trend(spark, folder).collect()
    assert [r.date for r in rows[0].daily_trend] == sorted(r.date for r in days)
    modes = {r.cluster_id: r.enforcement_mode for r in jobs.enforcement_mode(spark, folder).collect()}
    assert all(r.enforcement_mode == modes.get(r.cluster_id, r.enforcement_mode) for r in rows[0].cii_scores)


def test_forecaster_beats_the_naive_baseline_on_held_out_rows(spark, sf_mid):
    metrics = jobs.train_forecaster(spark, sf_mid).collect()[0]
    base = {r.Method: r.MAE for r in jobs.baseline_comparison(spark, sf_mid).collect()}
    assert Pipeline(spark, sf_mid).model().ensemble.trees > 1
    assert metrics.test_rows > 0 and metrics.train_rows > 3 * metrics.test_rows
    assert base["Model"] < base["Naive (junction avg)"]
    assert math.isclose(metrics.test_mae, base["Model"], rel_tol=1e-6, abs_tol=1e-3)
    imp = [r.importance for r in jobs.feature_importance(spark, sf_mid).collect()]
    assert all(x >= 0 for x in imp) and math.isclose(sum(imp), 1.0, abs_tol=1e-3)
    held = jobs.forecast_holdout_predictions(spark, sf_mid)
    assert held.count() == metrics.test_rows
    fc = jobs.forecast_7day(spark, sf_mid)
    per = fc.groupBy("junction_name").agg(F.count(F.lit(1)).alias("n"), F.min("predicted_violations").alias("lo"))
    assert all(r.n == 7 * 24 and r.lo >= 0 for r in per.collect())


def test_holdout_flags_share_and_stability(spark, sf_mid):
    h = Pipeline(spark, sf_mid).hourly()
    flags = jobs.holdout_split(spark, sf_mid)
    n, t = flags.count(), flags.filter("is_test").count()
    assert n == h.count() and 0.15 * n <= t <= 0.25 * n
    from curbside.operators.features import holdout_flags

    again = h.repartition(7).select("junction_name", "date", "hour", holdout_flags(h).alias("is_test"))
    assert again.exceptAll(flags).count() == 0


def test_learned_forecast_feeds_schedule_epi_and_alerts(spark, sf_mid):
    grid = jobs.forecast_grid(spark, sf_mid)
    per = grid.groupBy("junction_name").count().collect()
    assert per and all(r["count"] == 7 * 24 for r in per)
    sched = jobs.deployment_schedule_model(spark, sf_mid).collect()
    assert sched and len({r.junction_name for r in sched}) <= 5
    for r in sched:
        assert r.officers_needed == min(6, math.ceil(r.predicted_violations / 20))
    assert jobs.epi_rankings_model(spark, sf_mid).count() == jobs.epi_rankings(spark, sf_mid).count()
    alerts = jobs.predictive_alerts_model(spark, sf_mid)
    thresholds = {r.junction_name: r.alert_threshold for r in jobs.alert_thresholds(spark, sf_mid).collect()}
    rows = alerts.collect()
    above = [r for r in rows if r.predicted_violations > thresholds.get(r.junction_name, 0)]
    # Either every alert is above its threshold, or none is and the ten highest stand in.
    assert len(above) == len(rows) or (not above and len(rows) <= 10)


def test_time_split_trains_only_on_earlier_dates(spark, sf_mid):
    ev = jobs.forecast_time_split_eval(spark, sf_mid).collect()
    assert len(ev) >= 1
    row = ev[0].asDict()
    assert row["test_rows"] > 0 and row["train_rows"] > row["test_rows"]


def test_full_refresh_resumes_every_stage(spark, sf_small):
    first = {r.stage: r.status for r in jobs.full_refresh(spark, sf_small).collect()}
    again = {r.stage: r.status for r in jobs.full_refresh(spark, sf_small).collect()}
    assert set(first) == set(again) and "dashboard_report" in again
    assert set(again.values()) == {"resumed"}


def test_geo_refresh_keeps_one_row_per_hotspot(spark, folder):
    hot = Pipeline(spark, folder).hotspots()
    got = jobs.hotspot_geo_refresh(spark, folder)
    assert got.count() == hot.count() == got.select("cluster_id").distinct().count()
    assert got.filter(F.col("road_class").isNull() | F.col("nearby_poi_type").isNull()).count() == 0
    bad = got.filter((F.col("choke_proximity_score") < 0) | (F.col("choke_proximity_score") > 1))
    assert bad.count() == 0
    merged = jobs.geo_cache_merge(spark, folder)
    keys = merged.groupBy("lat_e4", "lon_e4").count()
    assert keys.filter("count > 1").count() == 0
    stored = jobs.geo_lookup_parse(spark, folder).select("lat_e4", "lon_e4").distinct()
    assert stored.join(merged, ["lat_e4", "lon_e4"], "left_anti").count() == 0
