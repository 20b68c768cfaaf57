"""Density clustering and radius counts against a brute-force implementation."""

from __future__ import annotations

import math

import numpy as np
import pytest

from curbside.operators.clean import midblock_located
from curbside.operators.spatial import CellGrid, Refinement, dbscan, radius_neighbor_counts
from curbside.plans.context import Pipeline

EPS = 0.5
MIN_PTS = 10


def brute_force(points):
    """Sequential DBSCAN over (id, lat, lon) tuples; clusters numbered by smallest core id."""
    ids = [p[0] for p in points]
    lat = np.radians([p[1] for p in points])
    lon = np.radians([p[2] for p in points])
    a = (np.sin((lat[:, None] - lat[None, :]) / 2) ** 2
         + np.cos(lat[:, None]) * np.cos(lat[None, :]) * np.sin((lon[:, None] - lon[None, :]) / 2) ** 2)
    near = 2 * 6371 * np.arcsin(np.sqrt(np.minimum(1, a))) <= EPS
    core = near.sum(1) >= MIN_PTS
    comp = -np.ones(len(points), dtype=int)
    c = 0
    for i in range(len(points)):
        if core[i] and comp[i] < 0:
            stack, comp[i] = [i], c
            while stack:
                j = stack.pop()
                for k in np.nonzero(near[j] & core)[0]:
                    if comp[k] < 0:
                        comp[k] = c
                        stack.append(k)
            c += 1
    first = {}
    for i in np.nonzero(core)[0]:
        first[comp[i]] = min(first.get(comp[i], ids[i]), ids[i])
    number = {cc: r for r, cc in enumerate(sorted(first, key=first.get))}
    labels = []
    for i in range(len(points)):
        if core[i]:
            labels.append(number[comp[i]])
        else:
            ls = [number[comp[k]] for k in np.nonzero(near[i] & core)[0]]
            labels.append(min(ls) if ls else -1)
    return {ids[i]: (labels[i], bool(core[i]), int(near[i].sum())) for i in range(len(points))}


def run(spark, points, partitions=3, refine=Refinement()):
    df = spark.createDataFrame(points, "id string, latitude double, longitude double").repartition(partitions)
    return {r.id: (r.label, r.is_core) for r in dbscan(df, refine=refine).collect()}


def counts(spark, points, refine=Refinement()):
    df = spark.createDataFrame(points, "id string, latitude double, longitude double")
    return {r.id: r.neighbors for r in radius_neighbor_counts(df, refine=refine).collect()}


def offset(lat, lon, north_km, east_km):
    return lat + math.degrees(north_km / 6371.0), lon + math.degrees(east_km / (6371.0 * math.cos(math.radians(lat))))


def test_cell_diameter_within_eps():
    g = CellGrid(EPS)
    assert 2 * math.sin(math.radians(g.dlat) / 2) ** 2 <= math.sin(EPS / 6371.0 / 2) ** 2


def test_ten_identical_points_cluster_nine_are_noise(spark):
    ten = [(f"a{i:02d}", 12.9, 77.6) for i in range(10)]
    nine = [(f"b{i:02d}", 13.0, 77.7) for i in range(9)]
    got = run(spark, ten + nine)
    assert all(got[p[0]] == (0, True) for p in ten)
    assert all(got[p[0]] == (-1, False) for p in nine)


def test_border_point_takes_lower_label_and_clusters_stay_apart(spark):
    # Two clusters whose nearest cores are 0.9 km apart; "z" sits between them,
    # reaches one core of each, and has too few neighbours to be core itself.
    a_star = offset(12.9, 77.6, 0.0, -0.45)
    a_far = offset(12.9, 77.6, 0.0, -0.75)
    b_star = offset(12.9, 77.6, 0.0, 0.45)
    b_far = offset(12.9, 77.6, 0.0, 0.75)
    pts = [("a_star", *a_star), ("b_star", *b_star), ("z", 12.9, 77.6)]
    pts += [(f"a{i:02d}", *a_far) for i in range(9)] + [(f"b{i:02d}", *b_far) for i in range(9)]
    got = run(spark, pts)
    assert got["z"] == (0, False)
    assert got["a00"] == (0, True) and got["b00"] == (1, True)
    assert got == {k: v[:2] for k, v in brute_force(pts).items()}


def test_dense_chain_across_cells_is_one_cluster(spark):
    pts = []
    for step in range(40):
        lat, lon = offset(12.9, 77.6, 0.0, 0.2 * step)
        pts += [(f"p{step:02d}_{i}", lat, lon) for i in range(10)]
    got = run(spark, pts)
    assert {v for v in got.values()} == {(0, True)}


def test_random_points_match_brute_force_under_repartitioning(spark):
    rng = np.random.default_rng(7)
    pts = []
    for c in range(6):
        clat, clon = 12.9 + rng.uniform(0, 0.05), 77.6 + rng.uniform(0, 0.05)
        for i in range(rng.integers(5, 40)):
            lat, lon = offset(clat, clon, rng.normal(0, 0.25), rng.normal(0, 0.25))
            pts.append((f"c{c}_{i:03d}", float(lat), float(lon)))
    pts += [(f"n{i:03d}", 12.9 + rng.uniform(0, 0.06), 77.6 + rng.uniform(0, 0.06)) for i in range(60)]
    pts += [pts[3], pts[3]]  # repeated rows are separate points
    want = brute_force(pts)
    for parts in (1, 5):
        got = run(spark, pts, parts)
        assert got == {k: v[:2] for k, v in want.items()}
    df = spark.createDataFrame(pts, "id string, latitude double, longitude double")
    counts = {r.id: (r.neighbors, r.total_pairs) for r in radius_neighbor_counts(df).collect()}
    assert {k: v[0] for k, v in counts.items()} == {k: v[2] for k, v in want.items()}
    assert next(iter(counts.values()))[1] == sum(v[2] for k, v in want.items()) + want[pts[3][0]][2] * 2


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_real_midblock_points_match_brute_force(spark, sf_small, odd_dir, which):
    folder = sf_small if which == "sf" else odd_dir
    pts = midblock_located(Pipeline(spark, folder).clean()).select("id", "latitude", "longitude")
    rows = [tuple(r) for r in pts.collect()]
    # Ids can repeat with other coordinates (re-exports), so compare per (id, position).
    keyed = [(f"{i}|{la!r}|{lo!r}", la, lo) for i, la, lo in rows]
    got = {}
    for r in dbscan(pts).collect():
        got.setdefault(f"{r.id}|{r.latitude!r}|{r.longitude!r}", set()).add((r.label, r.is_core))
    want = brute_force(keyed)
    assert {k: {v[:2]} for k, v in want.items()} == got


def blob(rng, name, lat, lon, n, spread_km):
    return [(f"{name}{i:04d}", *map(float, offset(lat, lon, *rng.uniform(-spread_km, spread_km, 2)))) for i in range(n)]


# Tight budgets send every straddling pair through the quadtree down to its
# last level; the defaults only refine the dense cells.
REFINEMENTS = [Refinement(), Refinement(levels=4, point_budget=1, pair_budget=1), Refinement(levels=2, point_budget=3, pair_budget=9)]


@pytest.mark.parametrize("refine", REFINEMENTS)
def test_dense_straddling_cells_match_brute_force(spark, refine):
    rng = np.random.default_rng(11)
    pts = blob(rng, "a", 12.9, 77.6, 400, 0.3)
    pts += blob(rng, "b", *offset(12.9, 77.6, 0.2, 0.7), 300, 0.25)
    pts += blob(rng, "c", *offset(12.9, 77.6, -0.9, 0.1), 40, 0.05)
    pts += [(f"n{i:03d}", 12.9 + rng.uniform(-0.02, 0.02), 77.6 + rng.uniform(-0.02, 0.02)) for i in range(80)]
    pts += [pts[5], pts[5], pts[420]]
    want = brute_force(pts)
    assert run(spark, pts, 4, refine) == {k: v[:2] for k, v in want.items()}
    assert counts(spark, pts, refine) == {k: v[2] for k, v in want.items()}


@pytest.mark.parametrize("gap_km", [0.47, 0.53])
@pytest.mark.parametrize("refine", REFINEMENTS[:2])
def test_dense_groups_link_only_across_a_gap_within_eps(spark, refine, gap_km):
    # Two dense lines of points facing each other across a gap just inside or
    # just outside eps: one cluster or two, decided by the closest pair only.
    pts = []
    for i in range(150):
        north = -0.3 + 0.6 * i / 149
        pts.append((f"l{i:03d}", *offset(12.9, 77.6, north, 0.0)))
        pts.append((f"r{i:03d}", *offset(12.9, 77.6, north, gap_km)))
    want = brute_force(pts)
    got = run(spark, pts, 3, refine)
    assert got == {k: v[:2] for k, v in want.items()}
    assert len({v[0] for v in got.values()}) == (1 if gap_km < EPS else 2)
