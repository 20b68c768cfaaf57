"""Station ownership of junctions and the junction-to-cluster radius join, on hand-built rows."""

from __future__ import annotations

import numpy as np

from curbside.functions.expressions import haversine_km_py
from curbside.operators.hotspots import junction_cluster_overlap
from curbside.operators.spatial import radius_pairs
from curbside.operators.stations import station_junction_coverage


def rows(spark, data, schema):
    return spark.createDataFrame(data, schema)


def test_coverage_ownership_ties_and_excluded_rows(spark):
    data = (
        [("J1", "A")] * 3 + [("J1", "B")] * 3 + [("J1", "D")]
        + [("J2", "B")] * 2 + [("J2", "C")]
        + [("No Junction", "C")] * 5 + [(None, "A")] * 4 + [("J2", None)] * 9
    )
    got = {r.police_station: r.asDict() for r in station_junction_coverage(
        rows(spark, data, "junction_name string, police_station string")).collect()}
    assert set(got) == {"A", "B", "C", "D"}
    # A and B tie at J1 (3 each): A owns it as the alphabetically first station.
    assert got["A"] == dict(police_station="A", owned_junctions=1, violations_at_owned=7, filed_by_self=3,
                            filed_by_others=4, self_share=0.429, filed_elsewhere=0,
                            top_other_station="B", top_other_violations=3)
    assert got["B"] == dict(police_station="B", owned_junctions=1, violations_at_owned=3, filed_by_self=2,
                            filed_by_others=1, self_share=0.667, filed_elsewhere=3,
                            top_other_station="C", top_other_violations=1)
    # C files only at J2 once (its 'No Junction' rows do not count) and owns nothing.
    assert got["C"] == dict(police_station="C", owned_junctions=0, violations_at_owned=0, filed_by_self=0,
                            filed_by_others=0, self_share=None, filed_elsewhere=1,
                            top_other_station=None, top_other_violations=None)
    assert got["D"]["filed_elsewhere"] == 1 and got["D"]["owned_junctions"] == 0


def test_radius_pairs_match_brute_force(spark):
    rng = np.random.default_rng(3)
    left = [(f"l{i}", 12.9 + rng.uniform(0, 0.03), 77.6 + rng.uniform(0, 0.03)) for i in range(60)]
    right = [(f"r{i}", 12.9 + rng.uniform(0, 0.03), 77.6 + rng.uniform(0, 0.03)) for i in range(200)]
    right += [right[0]]  # a repeated right row pairs twice
    want = sorted((a, b) for a, la, lo in left for b, ra, ro in right if haversine_km_py(la, lo, ra, ro) <= 0.5)
    lf = rows(spark, left, "lid string, latitude double, longitude double")
    rf = rows(spark, right, "rid string, latitude double, longitude double")
    got = sorted((r.lid, r.r_rid) for r in radius_pairs(lf, rf, 0.5).collect())
    assert got == want and len(want) > 0


def test_junction_overlaps_only_clusters_with_a_core_in_reach(spark):
    junctions = rows(spark, [("Gate Jn", 12.9, 77.6, 30), ("Far Jn", 13.5, 77.6, 12)],
                     "junction_name string, centroid_lat double, centroid_lon double, violation_count long")
    # Cluster 0: cores 0.2 km north of the gate, repeated twice, plus a border point right at the gate.
    # Cluster 1: only a border point within reach, its cores 0.8 km away.
    north = 12.9 + 0.2 / 111.195
    labelled = rows(spark, [
        (north, 77.6, 0, True), (north, 77.6, 0, True), (12.9, 77.6, 0, False),
        (12.9 - 0.3 / 111.195, 77.6, 1, False), (12.9 - 0.8 / 111.195, 77.6, 1, True),
        (12.9, 77.601, -1, False),
    ], "latitude double, longitude double, label int, is_core boolean")
    got = [r.asDict() for r in junction_cluster_overlap(junctions, labelled).collect()]
    assert got == [dict(junction_name="Gate Jn", junction_violations=30, cluster_label=0, cluster_violations=3,
                        core_violations_within=2, nearest_core_km=0.2)]
