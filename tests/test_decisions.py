"""Hand-computed cases for station, scoring, alert, window and geo operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from curbside.operators import features as feat
from curbside.operators.alerts import predictive_alerts
from curbside.operators.geo import enrich_hotspots, merge_geo_attributes
from curbside.operators.hotspots import HOTSPOT_COLUMNS, junction_hotspots
from curbside.operators.profiles import keep_top_keys
from curbside.operators.clean import clean_violations
from curbside.operators.scoring import (
    congestion_index,
    priority_index,
    relief_estimate,
    speed_estimate,
    weight_sensitivity,
)
from curbside.operators.stations import station_priority
from curbside.sources.tables import VIOLATIONS_SCHEMA

STATS = ("police_station string, total_violations long, unactioned_count long, avg_lag_hours double, "
         "unique_officers long, unique_junctions long, peak_hour int, peak_day string, unactioned_pct double, "
         "violations_per_officer double, weekend_ratio double, night_ratio double")


def test_station_priority_and_staffing(spark):
    stats = spark.createDataFrame([
        ("A", 100, 0, 1.0, 2, 4, 9, "Monday", 0.0, 50.0, 0.2, 0.1),
        ("B", 50, 0, 1.0, 5, 2, 9, "Monday", 0.0, 10.0, 0.5, 0.1),
        ("C", 10, 0, 1.0, 0, 1, 9, "Monday", 0.0, None, 0.0, 0.0),
    ], STATS)
    got = {r.police_station: r for r in station_priority(stats).collect()}
    assert got["A"].priority_score == 92.0 and got["B"].priority_score == 41.0
    assert (got["A"].priority_rank, got["B"].priority_rank) == (1, 2)
    assert (got["A"].recommended_officers, got["B"].recommended_officers, got["C"].recommended_officers) == (1, 1, None)


def test_staffing_uses_the_station_own_load(spark):
    stats = spark.createDataFrame([
        ("A", 10, 0, 1.0, 1, 1, 9, "Monday", 0.0, 10.0, 0.0, 0.0),
        ("B", 120, 0, 1.0, 1, 9, 9, "Monday", 0.0, 120.0, 0.0, 0.0),
    ], STATS)
    got = {r.police_station: (r.priority_rank, r.recommended_officers) for r in station_priority(stats).collect()}
    assert got == {"B": (1, 3), "A": (2, 1)}


ENRICHED = ", ".join(f"{c} {t}" for c, t in zip(HOTSPOT_COLUMNS, [
    "int", "double", "double", "long", "double", "string", "string", "string", "string", "int", "string", "double",
])) + ", road_class string, road_capacity_loss_factor double, nearby_poi_type string, choke_proximity_score double"


def clean_rows(spark, junction, hours, status="approved"):
    rows = []
    for i, h in enumerate(hours):
        rows.append(tuple({
            "id": f"{junction[:3]}{i:03d}", "latitude": 12.9, "longitude": 77.6, "junction_name": junction,
            "created_datetime": f"2024-01-0{1 + i % 5} {h:02d}:00:00+00", "validation_status": status,
            "violation_type": '["WRONG PARKING"]', "police_station": "PS1", "vehicle_type": "CAR",
        }.get(f.name) for f in VIOLATIONS_SCHEMA.fields))
    return clean_violations(spark.createDataFrame(rows, VIOLATIONS_SCHEMA))


def test_congestion_index_worked_example(spark):
    enriched = spark.createDataFrame(
        [(0, 12.9, 77.6, 10, 1.0, "Jn A", "PS1", "CAR", "WRONG PARKING", 9, "Monday", 100.0, "arterial", 0.3,
          "none", 0.5)], ENRICHED)
    clean = clean_rows(spark, "Jn A", [8, 9, 17, 18, 1, 2, 3, 4, 5, 6])
    r = congestion_index(enriched, clean).collect()[0]
    assert (r.density_score, r.junction_multiplier, r.peak_hour_concentration, r.vehicle_severity_avg) == (
        100.0, 1.8, 40.0, 1.2)
    assert (r.CII, r.CII_band) == (52.3, "High")


def test_priority_index_and_relief(spark):
    cii = spark.createDataFrame([
        (0, "A", 1000, 100.0, 1.8, 0.0, 1.2, 30.0, 50.0, "arterial", "none", 52.3, "High", True),
        (1, "B", 100, 10.0, 1.8, 0.0, 1.2, 30.0, 50.0, "arterial", "none", 40.0, "Medium", True),
    ], "cluster_id int, junction_name string, violation_count long, density_score double, junction_multiplier double, "
       "peak_hour_concentration double, vehicle_severity_avg double, road_capacity_score double, choke_score double, "
       "road_class string, nearby_poi_type string, CII double, CII_band string, is_estimated_metric boolean")
    enriched = spark.createDataFrame([
        (0, 12.9, 77.6, 1000, 1.0, "A", "PS1", "CAR", "NO PARKING", 23, "Friday", 100.0, "local", 0.9, "none", 0.0),
        (1, 12.9, 77.6, 100, 1.0, "B", "PS1", "SCOOTER", "WRONG PARKING", 9, "Monday", 10.0, "local", 0.9, "none", 0.0),
    ], ENRICHED)
    forecast = spark.createDataFrame([("A", 80), ("B", 100)], "junction_name string, predicted_violations int")
    got = {r.cluster_id: r for r in priority_index(cii, enriched, forecast).collect()}
    assert got[0].EPI == 80.3 and got[0].forecasted_violations_norm == 80.0 and got[0].rank == 1
    assert got[0].recommended_action == "Deploy 1 officers, Friday 23:00-25:00, focus on CAR no parking"
    cii2 = cii.withColumn("CII", F.when(F.col("cluster_id") == 0, 60.0).otherwise(40.0))
    relief = {r.cluster_id: r.expected_relief_pct for r in relief_estimate(cii2).collect()}
    assert relief == {0: 45.0, 1: 20.0}


@pytest.mark.parametrize("n, want", [(0, (33.6, 34.6, 3.2)), (100, (20.6, 31.4, 52.4)), (10000, (5.0, 5.0, 0.0))])
def test_speed_estimate(spark, n, want):
    cii = spark.createDataFrame([(0, "Jn A", 1.8, 50.0)], "cluster_id int, junction_name string, "
                                "junction_multiplier double, CII double")
    enriched = spark.createDataFrame([(0, 9)], "cluster_id int, peak_hour int")
    clean = clean_rows(spark, "Jn A", [9] * n) if n else clean_rows(spark, "Jn B", [9])
    r = speed_estimate(cii, enriched, clean).collect()[0]
    assert (r.current_speed_kmh, r.predicted_speed_kmh, r.improvement_pct) == want
    assert r.violations_at_peak == n


def test_alerts_threshold_and_fallback(spark):
    day = dt.date(2024, 6, 1)
    f = spark.createDataFrame([("J", day, "Saturday", h, p) for h, p in enumerate([10, 50, 51, 101])],
                              "junction_name string, date date, day_name string, hour int, predicted_violations int")
    thr = spark.createDataFrame([("J", 10.0)], "junction_name string, alert_threshold double")
    got = sorted((r.predicted_violations, r.recommended_officers, r.severity) for r in predictive_alerts(f, thr).collect())
    assert got == [(50, 3, "Watch"), (51, 3, "Warning"), (101, 6, "Critical")]
    high = spark.createDataFrame([("J", 1000.0)], "junction_name string, alert_threshold double")
    f12 = spark.createDataFrame([("J", day, "Saturday", h, h % 3) for h in range(12)],
                                "junction_name string, date date, day_name string, hour int, predicted_violations int")
    back = predictive_alerts(f12, high).collect()
    assert len(back) == 10 and {r.severity for r in back if r.predicted_violations == 0} == {None}


def test_sensitivity_weights(spark):
    epi = spark.createDataFrame([(i, float(i), 100.0 - i, 50.0, float(i)) for i in range(15)],
                                "cluster_id int, violation_density_norm double, congestion_impact_norm double, "
                                "forecasted_violations_norm double, EPI double")
    got = {(r.perturbed_feature, r.perturbation): r for r in weight_sensitivity(epi).collect()}
    assert len(got) == 6
    assert got[("VD", "20%")].new_weight == 0.6 and got[("FV", "-20%")].new_weight == 0.12
    assert all(r.stability_score == f"{r.top10_overlap * 10}%" for r in got.values())


def test_trailing_means_skip_gaps(spark):
    rows = [("J", dt.date(2024, 1, d), 0, 0, 1, t) for d, t in zip([1, 2, 5, 9, 20], [10, 20, 30, 40, 50])]
    hourly = spark.createDataFrame(rows, "junction_name string, date date, hour int, day_num int, month int, "
                                         "violations long")
    got = [r.rolling_3d_avg for r in feat.daily_lags(hourly).orderBy("date").collect()]
    assert got == [None, 10.0, 15.0, 20.0, 30.0]


def test_choke_scaling_and_defaults(spark):
    hot = spark.createDataFrame([
        (0, 12.90001, 77.60001), (1, 12.91, 77.61), (2, 12.92, 77.62), (3, None, None), (4, 13.5, 77.9),
    ], "cluster_id int, centroid_lat double, centroid_lon double")
    geo = spark.createDataFrame([
        (129000, 776000, "arterial", "metro_station", 10.0), (129100, 776100, "collector", "metro_station", 100.0),
        (129200, 776200, "local", "none", 500.0),
    ], "lat_e4 long, lon_e4 long, road_class string, nearby_poi_type string, poi_distance_m double")
    got = {r.cluster_id: r for r in enrich_hotspots(hot, geo).collect()}
    assert [got[i].choke_proximity_score for i in range(3)] == [1.0, 0.089, 0.0]
    assert (got[3].road_class, got[3].nearby_poi_type, got[3].road_capacity_loss_factor) == ("local", "none", 0.9)
    assert got[4].choke_proximity_score == 0.0


def test_geo_merge_keeps_stored_and_takes_earliest(spark):
    stored = spark.createDataFrame([("12.975_77.579", "local", "none", 500.0)],
                                   "geo_key string, road_class string, nearby_poi_type string, poi_distance_m double")
    t = dt.datetime(2024, 6, 1)
    incoming = spark.createDataFrame([
        ("12.9750_77.5790", "arterial", "metro_station", 10.0, t),             # same key, padded: stored wins
        ("13.0_77.6", "collector", "none", 500.0, t + dt.timedelta(hours=1)),
        ("13.0000_77.6000", "arterial", "none", 500.0, t),                    # earlier fetch of the same key
        ("13.1_77.7", None, "none", None, t), ("13.1_77.7", None, "none", None, t),
    ], "geo_key string, road_class string, nearby_poi_type string, poi_distance_m double, fetched_at timestamp")
    got = {(r.lat_e4, r.lon_e4): r for r in merge_geo_attributes(stored, incoming).collect()}
    assert len(got) == 3
    assert got[(129750, 775790)].road_class == "local" and got[(129750, 775790)].source == "stored"
    assert got[(130000, 776000)].road_class == "arterial" and got[(130000, 776000)].geo_key == "13.0_77.6"
    assert got[(131000, 777000)].road_class is None


def test_hotspot_threshold_and_mode_ties(spark):
    clean = clean_rows(spark, "Nine", [9] * 9).unionByName(clean_rows(spark, "Ten", [9] * 10))
    # Dates 2024-01-01 (Monday) and 2024-01-05 (Friday) occur equally often: Friday wins the tie.
    got = {r.junction_name: r for r in junction_hotspots(clean).collect()}
    assert set(got) == {"Ten"} and got["Ten"].peak_day == "Friday" and got["Ten"].risk_score == 100.0


def test_excluded_keys_leave_their_place_to_others(spark):
    names = ["No Junction"] * 4 + ["A"] * 3 + ["B"] * 2 + ["C", None]
    rows = spark.createDataFrame([(n,) for n in names], "junction_name string")
    kept = keep_top_keys(rows, "junction_name", 2, exclude=["No Junction"])
    assert sorted(r.junction_name for r in kept.collect()) == ["A"] * 3 + ["B"] * 2
    assert {r.junction_name for r in keep_top_keys(rows, "junction_name", 2).collect()} == {"No Junction", "A"}
