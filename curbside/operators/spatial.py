"""Radius neighbourhoods and density clustering on latitude/longitude points.

A bare distance join is a nested loop, so points are bucketed into grid
cells sized so that any two points of one cell are within ``eps`` (haversine,
exact bound, see ``CellGrid``).  Neighbourhood work then becomes an equi-join
between a cell and the few cells that can hold points within ``eps``, and
whole-cell answers (every point of a cell pair within reach, or none) are
decided from bounding boxes without listing point pairs.  This is the grid
method of Gan and Tao, "DBSCAN Revisited" (SIGMOD 2015), expressed as joins
and aggregates.

Equal coordinates are collapsed into one weighted point first, so repeated
records and exact duplicates cost nothing extra.

Cell pairs that straddle ``eps`` are never compared whole when they are
dense.  Each cell's points are split into a quadtree (``QUAD_LEVELS``
halvings per axis), and node boxes are compared before points: a node wholly
within reach adds its weight (or proves a cluster link) at once, a node wholly
out of reach is dropped, and only the nodes that straddle the radius are
split further.  Points are compared one by one only inside small nodes near
the boundary, so the work grows with the boundary, not with the product of
two dense cells.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions.frames import with_scalars

from curbside.functions.expressions import EARTH_RADIUS_KM, haversine_km
from curbside.operators.graph import connected_components
from curbside.sources.stages import ensure_checkpoint_dir

EPS_KM = 0.5
MIN_SAMPLES = 10
_BAND_BITS = 1 << 32
# Quadtree depth inside a cell (64 x 64 leaves, a few metres at eps = 0.5 km).
QUAD_LEVELS = 6
# Largest node (distinct points) compared point by point with one query point.
POINT_BUDGET = 1024
# Largest product of distinct cores compared point by point between two nodes.
PAIR_BUDGET = 1 << 20


@dataclass(frozen=True)
class CellGrid:
    """Latitude bands of height ``dlat`` degrees, each cut into longitude cells.

    The band height is 2*asin(sin(theta/2)/sqrt(2)) for theta = eps/R, and a
    band's cell width is dlat / cos(a) with ``a`` the band's smallest |lat|.
    With the haversine identity hav(d) = hav(dphi) + cos(p1)cos(p2)hav(dlmb)
    and concavity of sin, two points of one cell satisfy
    hav(d) <= 2*hav(dlat) <= hav(theta), i.e. they are within eps.
    """

    eps_km: float = EPS_KM

    @property
    def theta(self) -> float:
        return self.eps_km / EARTH_RADIUS_KM

    @property
    def dlat(self) -> float:
        return math.degrees(2 * math.asin(math.sin(self.theta / 2) / math.sqrt(2))) * (1 - 1e-9)

    @property
    def reach_bands(self) -> int:
        return math.ceil(math.degrees(self.theta) / self.dlat)

    def band(self, lat: Column) -> Column:
        return F.floor(lat / F.lit(self.dlat)).cast("long")

    def band_min_abs(self, band: Column) -> Column:
        lo = band.cast("double") * F.lit(self.dlat)
        hi = (band + 1).cast("double") * F.lit(self.dlat)
        return F.when((lo <= 0) & (hi >= 0), F.lit(0.0)).otherwise(F.least(F.abs(lo), F.abs(hi)))

    def band_max_abs(self, band: Column) -> Column:
        lo = band.cast("double") * F.lit(self.dlat)
        hi = (band + 1).cast("double") * F.lit(self.dlat)
        return F.least(F.greatest(F.abs(lo), F.abs(hi)), F.lit(90.0))

    def cell_width(self, band: Column) -> Column:
        c = F.cos(F.radians(self.band_min_abs(band)))
        return F.least(F.lit(self.dlat) / F.greatest(c, F.lit(1e-12)), F.lit(360.0))

    def column(self, band: Column, lon: Column) -> Column:
        return F.floor(lon / self.cell_width(band)).cast("long")

    def lon_reach(self, band_a: Column, band_b: Column) -> Column:
        """Largest longitude gap (degrees) of two points within eps, one in each band."""
        ca = F.cos(F.radians(self.band_max_abs(band_a)))
        cb = F.cos(F.radians(self.band_max_abs(band_b)))
        s = F.lit(math.sin(self.theta / 2)) / F.sqrt(F.greatest(ca * cb, F.lit(1e-24)))
        return F.when(s >= 1, F.lit(180.0)).otherwise(F.degrees(F.lit(2.0) * F.asin(s)))


def _cell_id(band: Column, col: Column) -> Column:
    return band * F.lit(_BAND_BITS) + col


def _hav(x: Column) -> Column:
    return F.pow(F.sin(x / 2), 2)


def _box_bounds(prefix_a: str, prefix_b: str) -> tuple[Column, Column]:
    """Lower and upper bounds (as hav of the central angle) between two lat/lon boxes."""

    def c(p: str, n: str) -> Column:
        return F.col(f"{p}{n}")

    a, b = prefix_a, prefix_b
    gap_lat = F.greatest(F.lit(0.0), c(b, "lat_min") - c(a, "lat_max"), c(a, "lat_min") - c(b, "lat_max"))
    gap_lon = F.greatest(F.lit(0.0), c(b, "lon_min") - c(a, "lon_max"), c(a, "lon_min") - c(b, "lon_max"))
    span_lat = F.greatest(c(b, "lat_max") - c(a, "lat_min"), c(a, "lat_max") - c(b, "lat_min"))
    span_lon = F.greatest(c(b, "lon_max") - c(a, "lon_min"), c(a, "lon_max") - c(b, "lon_min"))

    def max_abs(p: str) -> Column:
        return F.greatest(F.abs(c(p, "lat_min")), F.abs(c(p, "lat_max")))

    def min_abs(p: str) -> Column:
        crosses = (c(p, "lat_min") <= 0) & (c(p, "lat_max") >= 0)
        return F.when(crosses, F.lit(0.0)).otherwise(F.least(F.abs(c(p, "lat_min")), F.abs(c(p, "lat_max"))))

    lower = _hav(F.radians(gap_lat)) + F.cos(F.radians(max_abs(a))) * F.cos(F.radians(max_abs(b))) * _hav(
        F.radians(F.least(gap_lon, F.lit(180.0)))
    )
    upper = _hav(F.radians(span_lat)) + F.cos(F.radians(min_abs(a))) * F.cos(F.radians(min_abs(b))) * _hav(
        F.radians(F.least(span_lon, F.lit(180.0)))
    )
    return lower, upper


def weighted_points(points: DataFrame, grid: CellGrid, id_col: str = "id") -> DataFrame:
    """Distinct coordinates with their multiplicity, smallest id and grid cell."""
    w = points.groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("w"), F.min(id_col).alias("min_id")
    )
    band = grid.band(F.col("latitude"))
    return (
        w.withColumn("band", band)
        .withColumn("cx", grid.column(F.col("band"), F.col("longitude")))
        .withColumn("cell", _cell_id(F.col("band"), F.col("cx")))
    )


def cell_table(wp: DataFrame) -> DataFrame:
    """One row per occupied cell: weight, distinct coordinates and bounding box."""
    return wp.groupBy("cell", "band", "cx").agg(
        F.sum("w").alias("W"),
        F.count(F.lit(1)).alias("n"),
        F.min("latitude").alias("lat_min"),
        F.max("latitude").alias("lat_max"),
        F.min("longitude").alias("lon_min"),
        F.max("longitude").alias("lon_max"),
    )


def _candidate_cells(c: DataFrame, grid: CellGrid) -> DataFrame:
    """Add ``ncell`` (one row each): every cell that may hold a point within eps of cell (band, cx)."""
    k = grid.reach_bands
    cand = c.withColumn("band2", F.explode(F.sequence(F.col("band") - k, F.col("band") + k)))
    w1 = grid.cell_width(F.col("band"))
    w2 = grid.cell_width(F.col("band2"))
    reach = grid.lon_reach(F.col("band"), F.col("band2"))
    lo = F.floor((F.col("cx").cast("double") * w1 - reach) / w2).cast("long")
    hi = F.floor(((F.col("cx") + 1).cast("double") * w1 + reach) / w2).cast("long")
    cand = cand.withColumn("cx2", F.explode(F.sequence(lo, hi)))
    return cand.withColumn("ncell", _cell_id(F.col("band2"), F.col("cx2"))).drop("band2", "cx2")


def neighbour_cells(cells: DataFrame, grid: CellGrid) -> DataFrame:
    """Pairs (cell, ncell) of occupied cells that may hold points within eps (self included).

    Candidate cells are enumerated from each cell's band and longitude range;
    the work is proportional to the number of occupied cells, not points.
    """
    cand = _candidate_cells(cells.select("cell", "band", "cx"), grid).select("cell", "ncell")
    return cand.join(cells.select(F.col("cell").alias("ncell")), "ncell").select("cell", "ncell")


def radius_pairs(left: DataFrame, right: DataFrame, eps_km: float = EPS_KM) -> DataFrame:
    """Every (left row, right row) pair within ``eps_km``, with ``distance_km``.

    Both sides carry ``latitude`` and ``longitude`` (other column names must
    differ); right columns come back prefixed ``r_``.  Each left row is matched
    by equi-join to the few grid cells that can reach it, never to the whole
    right side.
    """
    grid = CellGrid(eps_km)
    band = grid.band(F.col("latitude"))
    lq = left.withColumn("band", band).withColumn("cx", grid.column(F.col("band"), F.col("longitude")))
    lq = _candidate_cells(lq, grid).drop("band", "cx")
    rb = grid.band(F.col("latitude"))
    r = right.withColumn("ncell", _cell_id(rb, grid.column(rb, F.col("longitude"))))
    r = r.select("ncell", *[F.col(c).alias("r_" + c) for c in right.columns])
    d = haversine_km(F.col("latitude"), F.col("longitude"), F.col("r_latitude"), F.col("r_longitude"))
    return lq.join(r, "ncell").withColumn("distance_km", d).filter(F.col("distance_km") <= F.lit(eps_km)).drop("ncell")


def _classified_pairs(pairs: DataFrame, boxes_a: DataFrame, boxes_b: DataFrame, eps_km: float) -> DataFrame:
    """Tag cell pairs 'full' (all point pairs within eps), 'none' or 'partial' by bounding boxes."""
    a = boxes_a.select("cell", *[F.col(x).alias("a_" + x) for x in ("lat_min", "lat_max", "lon_min", "lon_max")])
    b = boxes_b.select(
        F.col("cell").alias("ncell"), *[F.col(x).alias("b_" + x) for x in ("lat_min", "lat_max", "lon_min", "lon_max")]
    )
    j = pairs.join(a, "cell").join(b, "ncell")
    lower, upper = _box_bounds("a_", "b_")
    return j.select("cell", "ncell", _kind(lower, upper, eps_km).alias("kind")).filter(F.col("kind") != "none")


def _within(eps_km: float) -> Column:
    return haversine_km(F.col("latitude"), F.col("longitude"), F.col("n_lat"), F.col("n_lon")) <= F.lit(eps_km)


@dataclass(frozen=True)
class Refinement:
    """How far dense straddling cells are split before points are compared."""

    levels: int = QUAD_LEVELS
    point_budget: int = POINT_BUDGET
    pair_budget: int = PAIR_BUDGET


def quadtree_points(pts: DataFrame, grid: CellGrid, levels: int) -> DataFrame:
    """Each point once per level 0..levels, with its quadtree node (qy, qx) inside its cell.

    Leaves are found once from the point's position in its cell; a node at a
    coarser level is its leaf index halved, so nodes nest exactly.
    """
    side = 1 << levels
    band = grid.band(F.col("latitude"))
    cx = grid.column(band, F.col("longitude"))
    fy = F.col("latitude") / F.lit(grid.dlat) - band.cast("double")
    fx = F.col("longitude") / grid.cell_width(band) - cx.cast("double")

    def leaf(f: Column) -> Column:
        return F.least(F.greatest(F.floor(f * F.lit(side)), F.lit(0)), F.lit(side - 1)).cast("int")

    t = pts.withColumn("_fy", leaf(fy)).withColumn("_fx", leaf(fx))
    t = t.withColumn("lvl", F.explode(F.sequence(F.lit(0), F.lit(levels))))
    scale = F.pow(F.lit(2.0), F.lit(levels) - F.col("lvl"))
    return t.withColumn("qy", F.floor(F.col("_fy") / scale).cast("int")).withColumn(
        "qx", F.floor(F.col("_fx") / scale).cast("int")
    ).drop("_fy", "_fx")


def quadtree_nodes(tagged: DataFrame) -> DataFrame:
    """Occupied quadtree nodes: bounding box, distinct points ``n``, weight ``W`` and parent index."""
    return tagged.groupBy("cell", "lvl", "qy", "qx").agg(
        F.min("latitude").alias("lat_min"), F.max("latitude").alias("lat_max"),
        F.min("longitude").alias("lon_min"), F.max("longitude").alias("lon_max"),
        F.count(F.lit(1)).alias("n"), F.sum("w").alias("W"),
    ).withColumn("pqy", F.floor(F.col("qy") / 2).cast("int")).withColumn("pqx", F.floor(F.col("qx") / 2).cast("int"))


def _kind(lower: Column, upper: Column, eps_km: float) -> Column:
    hav_eps = math.sin(eps_km / EARTH_RADIUS_KM / 2) ** 2
    return (
        F.when(upper <= F.lit(hav_eps * (1 - 1e-9)), "full")
        .when(lower > F.lit(hav_eps * (1 + 1e-9)), "none")
        .otherwise("partial")
    )


def _node_side(nodes: DataFrame, prefix: str, key: str) -> DataFrame:
    """Nodes renamed for one side of a pair; joined to a parent by (key, lvl, pqy, pqx)."""
    return nodes.select(
        F.col("cell").alias(key), "lvl",
        F.col("pqy").alias(prefix + "pqy"), F.col("pqx").alias(prefix + "pqx"),
        F.col("qy").alias(prefix + "qy"), F.col("qx").alias(prefix + "qx"),
        *[F.col(x).alias(prefix + x) for x in ("lat_min", "lat_max", "lon_min", "lon_max", "n", "W")],
    )


def neighbour_weights(
    points: DataFrame, eps_km: float = EPS_KM, id_col: str = "id", refine: Refinement = Refinement()
) -> DataFrame:
    """Weighted distinct coordinates with ``neighbors``: points within eps, self and repeats included."""
    grid = CellGrid(eps_km)
    wp = weighted_points(points, grid, id_col)
    cells = cell_table(wp)
    pairs = _classified_pairs(neighbour_cells(cells, grid), cells, cells, eps_km)
    return wp.join(_neighbour_sums(wp, wp, cells, pairs, eps_km, refine), ["latitude", "longitude"])


def _neighbour_sums(
    wp: DataFrame, all_wp: DataFrame, cells: DataFrame, pairs: DataFrame, eps_km: float, refine: Refinement
) -> DataFrame:
    """Weighted neighbour count of each point of ``wp`` among all points ``all_wp``.

    Wholly reachable neighbour cells add their weight; straddling cells with
    at most ``point_budget`` distinct points are compared point by point and
    denser ones go through the quadtree (``_refined_sums``).
    """
    full = (
        wp.select("latitude", "longitude", "cell")
        .join(pairs.filter(F.col("kind") == "full"), "cell")
        .join(cells.select(F.col("cell").alias("ncell"), "W"), "ncell")
        .groupBy("latitude", "longitude")
        .agg(F.sum("W").alias("nw"))
    )
    straddling = pairs.filter(F.col("kind") == "partial").join(
        cells.select(F.col("cell").alias("ncell"), F.col("n").alias("_nn")), "ncell"
    )
    small = straddling.filter(F.col("_nn") <= refine.point_budget).select("cell", "ncell")
    dense = straddling.filter(F.col("_nn") > refine.point_budget).select("cell", "ncell")
    other = all_wp.select(
        F.col("cell").alias("ncell"), F.col("latitude").alias("n_lat"), F.col("longitude").alias("n_lon"),
        F.col("w").alias("n_w"),
    )
    direct = (
        wp.select("latitude", "longitude", "cell")
        .join(small, "cell")
        .join(other, "ncell")
        .filter(_within(eps_km))
        .groupBy("latitude", "longitude")
        .agg(F.sum("n_w").alias("nw"))
    )
    parts = [full, direct]
    if not dense.isEmpty():
        parts.append(_refined_sums(wp, all_wp, dense, eps_km, refine))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("latitude", "longitude").agg(F.sum("nw").cast("long").alias("neighbors"))


def _refined_sums(wp: DataFrame, all_wp: DataFrame, dense: DataFrame, eps_km: float, refine: Refinement) -> DataFrame:
    """Neighbour weight of query points in dense straddling cells, descending each cell's quadtree.

    A pending row is (query point, neighbour node).  Its children are
    classified against the point: wholly within eps adds the child's weight,
    wholly beyond drops it, straddling children are compared point by point
    when small or at the last level, and split again otherwise.  Each level's
    pending rows are checkpointed, so lineage stays one level deep.
    """
    spark = wp.sparkSession
    ensure_checkpoint_dir(spark)
    grid = CellGrid(eps_km)
    tagged = quadtree_points(all_wp.select("latitude", "longitude", "cell", "w"), grid, refine.levels)
    tagged = tagged.join(dense.select(F.col("ncell").alias("cell")).distinct(), "cell", "left_semi").checkpoint()
    nodes = quadtree_nodes(tagged).checkpoint()

    pending = (
        wp.select("latitude", "longitude", "cell")
        .join(dense, "cell")
        .select("latitude", "longitude", "ncell", F.lit(0).alias("b_qy"), F.lit(0).alias("b_qx"))
    )
    found, compare = [], []
    for lvl in range(1, refine.levels + 1):
        child = _node_side(nodes.filter(F.col("lvl") == lvl), "b_", "ncell").drop("lvl")
        c = pending.select(
            "latitude", "longitude", "ncell", F.col("b_qy").alias("b_pqy"), F.col("b_qx").alias("b_pqx")
        ).join(child, ["ncell", "b_pqy", "b_pqx"])
        # The query point is a degenerate box.
        c = c.select(
            "*", F.col("latitude").alias("a_lat_min"), F.col("latitude").alias("a_lat_max"),
            F.col("longitude").alias("a_lon_min"), F.col("longitude").alias("a_lon_max"),
        )
        lower, upper = _box_bounds("a_", "b_")
        c = c.withColumn("kind", _kind(lower, upper, eps_km)).filter(F.col("kind") != "none")
        c = c.select("latitude", "longitude", "ncell", "b_qy", "b_qx", "b_n", "b_W", "kind").checkpoint()
        found.append(c.filter(F.col("kind") == "full").select("latitude", "longitude", F.col("b_W").alias("nw")))
        straddle = c.filter(F.col("kind") == "partial")
        last = lvl == refine.levels
        near = straddle if last else straddle.filter(F.col("b_n") <= refine.point_budget)
        compare.append(near.select("latitude", "longitude", "ncell", F.lit(lvl).alias("lvl"), "b_qy", "b_qx"))
        if last:
            break
        pending = straddle.filter(F.col("b_n") > refine.point_budget).select(
            "latitude", "longitude", "ncell", "b_qy", "b_qx"
        )
        if pending.isEmpty():
            break
    pts = tagged.select(
        F.col("cell").alias("ncell"), "lvl", F.col("qy").alias("b_qy"), F.col("qx").alias("b_qx"),
        F.col("latitude").alias("n_lat"), F.col("longitude").alias("n_lon"), F.col("w").alias("n_w"),
    )
    cmp = compare[0]
    for x in compare[1:]:
        cmp = cmp.unionByName(x)
    direct = cmp.join(pts, ["ncell", "lvl", "b_qy", "b_qx"]).filter(_within(eps_km)).select(
        "latitude", "longitude", F.col("n_w").alias("nw")
    )
    out = direct
    for x in found:
        out = out.unionByName(x)
    return out


def _core_links(
    core: DataFrame, straddling: DataFrame, core_cells: DataFrame, eps_km: float, refine: Refinement
) -> DataFrame:
    """Links (src, dst) among straddling core-cell pairs that hold two cores within eps.

    Pairs whose core counts multiply to at most ``pair_budget`` are compared
    point by point; denser pairs go through both cells' quadtrees
    (``_refined_links``).
    """
    sizes = core_cells.select("cell", F.col("n").alias("_na"))
    s = straddling.join(sizes, "cell").join(
        sizes.select(F.col("cell").alias("ncell"), F.col("_na").alias("_nb")), "ncell"
    )
    prod = F.col("_na").cast("long") * F.col("_nb")
    small = s.filter(prod <= refine.pair_budget).select("cell", "ncell")
    dense = s.filter(prod > refine.pair_budget).select("cell", "ncell")
    other = core.select(F.col("cell").alias("ncell"), F.col("latitude").alias("n_lat"), F.col("longitude").alias("n_lon"))
    links = (
        core.select("latitude", "longitude", "cell")
        .join(small, "cell")
        .join(other, "ncell")
        .filter(_within(eps_km))
        .select(F.col("cell").alias("src"), F.col("ncell").alias("dst"))
    )
    if not dense.isEmpty():
        links = links.unionByName(_refined_links(core, dense, eps_km, refine))
    return links.distinct()


def _refined_links(core: DataFrame, dense: DataFrame, eps_km: float, refine: Refinement) -> DataFrame:
    """Core links of dense cell pairs, descending both quadtrees together.

    A pending row is a pair of nodes, one in each cell.  A child pair wholly
    within eps proves the link and retires its cell pair; a pair wholly beyond
    is dropped; a straddling pair is compared point by point when its core
    counts multiply to at most ``pair_budget`` or at the last level, and split
    again otherwise.
    """
    ensure_checkpoint_dir(core.sparkSession)
    grid = CellGrid(eps_km)
    involved = dense.select("cell").unionByName(dense.select(F.col("ncell").alias("cell"))).distinct()
    tagged = quadtree_points(
        core.select("latitude", "longitude", "cell", F.lit(1).alias("w")).join(involved, "cell", "left_semi"),
        grid, refine.levels,
    ).checkpoint()
    nodes = quadtree_nodes(tagged).checkpoint()

    pending = dense.select(
        "cell", "ncell", F.lit(0).alias("a_qy"), F.lit(0).alias("a_qx"), F.lit(0).alias("b_qy"), F.lit(0).alias("b_qx")
    )
    linked, compare = [], []
    for lvl in range(1, refine.levels + 1):
        level = nodes.filter(F.col("lvl") == lvl)
        c = (
            pending.select(
                "cell", "ncell", F.col("a_qy").alias("a_pqy"), F.col("a_qx").alias("a_pqx"),
                F.col("b_qy").alias("b_pqy"), F.col("b_qx").alias("b_pqx"),
            )
            .join(_node_side(level, "a_", "cell").drop("lvl"), ["cell", "a_pqy", "a_pqx"])
            .join(_node_side(level, "b_", "ncell").drop("lvl"), ["ncell", "b_pqy", "b_pqx"])
        )
        lower, upper = _box_bounds("a_", "b_")
        c = c.withColumn("kind", _kind(lower, upper, eps_km)).filter(F.col("kind") != "none")
        c = c.select("cell", "ncell", "a_qy", "a_qx", "b_qy", "b_qx", "a_n", "b_n", "kind").checkpoint()
        done = c.filter(F.col("kind") == "full").select("cell", "ncell").distinct()
        linked.append(done)
        straddle = c.filter(F.col("kind") == "partial").join(done, ["cell", "ncell"], "left_anti")
        last = lvl == refine.levels
        small = F.col("a_n").cast("long") * F.col("b_n") <= refine.pair_budget
        near = straddle if last else straddle.filter(small)
        compare.append(near.select("cell", "ncell", F.lit(lvl).alias("lvl"), "a_qy", "a_qx", "b_qy", "b_qx"))
        if last:
            break
        pending = straddle.filter(~small).select("cell", "ncell", "a_qy", "a_qx", "b_qy", "b_qx")
        if pending.isEmpty():
            break

    a_pts = tagged.select(
        "cell", "lvl", F.col("qy").alias("a_qy"), F.col("qx").alias("a_qx"), "latitude", "longitude"
    )
    b_pts = tagged.select(
        F.col("cell").alias("ncell"), "lvl", F.col("qy").alias("b_qy"), F.col("qx").alias("b_qx"),
        F.col("latitude").alias("n_lat"), F.col("longitude").alias("n_lon"),
    )
    cmp = compare[0]
    for x in compare[1:]:
        cmp = cmp.unionByName(x)
    out = (
        cmp.join(a_pts, ["cell", "lvl", "a_qy", "a_qx"])
        .join(b_pts, ["ncell", "lvl", "b_qy", "b_qx"])
        .filter(_within(eps_km))
        .select("cell", "ncell")
    )
    for x in linked:
        out = out.unionByName(x)
    return out.select(F.col("cell").alias("src"), F.col("ncell").alias("dst"))


def radius_neighbor_counts(
    points: DataFrame, eps_km: float = EPS_KM, id_col: str = "id", refine: Refinement = Refinement()
) -> DataFrame:
    """Per input point: points within eps (itself and repeats included) and the total pair count."""
    nw = neighbour_weights(points, eps_km, id_col, refine).select("latitude", "longitude", "neighbors")
    per_point = points.select(id_col, "latitude", "longitude").join(nw, ["latitude", "longitude"])
    total = nw.join(
        points.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("w")), ["latitude", "longitude"]
    ).agg(F.coalesce(F.sum(F.col("w") * F.col("neighbors")), F.lit(0)).cast("long").alias("total_pairs"))
    return with_scalars(per_point, total).select(id_col, "latitude", "longitude", "neighbors", "total_pairs")


def dbscan(
    points: DataFrame, eps_km: float = EPS_KM, min_samples: int = MIN_SAMPLES, id_col: str = "id",
    refine: Refinement = Refinement(),
) -> DataFrame:
    """Label each input point: (id, latitude, longitude, label, is_core); see ``dbscan_coordinates``."""
    labels = dbscan_coordinates(points, eps_km, min_samples, id_col, refine)
    return points.select(id_col, "latitude", "longitude").join(labels, ["latitude", "longitude"]).select(
        id_col, "latitude", "longitude", "label", "is_core"
    )


def dbscan_coordinates(
    points: DataFrame, eps_km: float = EPS_KM, min_samples: int = MIN_SAMPLES, id_col: str = "id",
    refine: Refinement = Refinement(),
) -> DataFrame:
    """Density clusters of lat/lon points, one row per distinct coordinate.

    Returns (latitude, longitude, label, is_core) for every distinct
    coordinate of ``points``; repeated points share their coordinate's row.

    A core point has at least ``min_samples`` points (itself included) within
    ``eps_km``; cores within reach share a cluster, transitively; a non-core
    point within reach of cores takes the lowest cluster number among them;
    others are noise (-1).  Clusters are numbered in order of their smallest
    core id.  The result depends on neither row order nor partitioning.
    """
    grid = CellGrid(eps_km)
    ensure_checkpoint_dir(points.sparkSession)
    # Checkpoints cut the lineage at each reused intermediate, so the later
    # joins and the component loop start from stored tables.
    wp = weighted_points(points, grid, id_col).checkpoint()
    cells = cell_table(wp).checkpoint()
    pairs = _classified_pairs(neighbour_cells(cells, grid), cells, cells, eps_km).checkpoint()

    # Core points: a cell with min_samples points makes all its points core;
    # points of lighter cells count their neighbours exactly.
    dense = cells.filter(F.col("W") >= min_samples).select("cell")
    light_wp = wp.join(dense, "cell", "left_anti")
    light_counts = _neighbour_sums(light_wp, wp, cells, pairs, eps_km, refine)
    light_core = light_counts.filter(F.col("neighbors") >= min_samples).select("latitude", "longitude")
    core = (
        wp.join(dense, "cell", "left_semi")
        .select("latitude", "longitude")
        .unionByName(light_core)
        .join(wp, ["latitude", "longitude"])
    )
    core = core.select("latitude", "longitude", "cell", "min_id").checkpoint()

    # Cells holding cores, linked when some pair of their cores is within eps.
    core_cells = core.groupBy("cell").agg(
        F.min("latitude").alias("lat_min"), F.max("latitude").alias("lat_max"),
        F.min("longitude").alias("lon_min"), F.max("longitude").alias("lon_max"),
        F.min("min_id").alias("cell_min_id"), F.count(F.lit(1)).alias("n"),
    )
    # Core boxes lie inside the cell boxes, so the pairs already found cover all core links.
    core_pairs = _classified_pairs(
        pairs.select("cell", "ncell").filter(F.col("cell") < F.col("ncell")), core_cells, core_cells, eps_km
    )
    full_links = core_pairs.filter(F.col("kind") == "full").select(F.col("cell").alias("src"), F.col("ncell").alias("dst"))
    core_cells = core_cells.checkpoint()
    partial_links = _core_links(
        core, core_pairs.filter(F.col("kind") == "partial").select("cell", "ncell"), core_cells, eps_km, refine
    )
    comps = connected_components(core_cells.select(F.col("cell").alias("node")), full_links.unionByName(partial_links))

    # Number clusters by their smallest core id.
    comp_min = comps.join(core_cells.select(F.col("cell").alias("node"), "cell_min_id"), "node").groupBy(
        "component"
    ).agg(F.min("cell_min_id").alias("first_id"))
    from pyspark.sql import Window

    numbered = comp_min.withColumn("label", (F.row_number().over(Window.orderBy("first_id")) - 1).cast("int"))
    cell_label = comps.join(numbered, "component").select(F.col("node").alias("cell"), "label").checkpoint()

    core_labelled = core.join(cell_label, "cell").select("latitude", "longitude", "label", F.lit(True).alias("is_core"))

    # Border points: non-core points within eps of some core take the lowest label.
    non_core = wp.join(core.select("latitude", "longitude"), ["latitude", "longitude"], "left_anti").select(
        "latitude", "longitude", "cell"
    )
    bpairs = _classified_pairs(pairs.select("cell", "ncell"), cells, core_cells, eps_km)
    full_b = non_core.join(bpairs.filter(F.col("kind") == "full"), "cell").join(
        cell_label.select(F.col("cell").alias("ncell"), F.col("label").alias("nl")), "ncell"
    )
    core_pts = core.join(cell_label, "cell").select(
        F.col("cell").alias("ncell"), F.col("latitude").alias("n_lat"), F.col("longitude").alias("n_lon"),
        F.col("label").alias("nl"),
    )
    partial_b = (
        non_core.join(bpairs.filter(F.col("kind") == "partial"), "cell").join(core_pts, "ncell").filter(_within(eps_km))
    )
    border = (
        full_b.select("latitude", "longitude", "nl")
        .unionByName(partial_b.select("latitude", "longitude", "nl"))
        .groupBy("latitude", "longitude")
        .agg(F.min("nl").alias("label"))
        .select("latitude", "longitude", "label", F.lit(False).alias("is_core"))
    )
    labels = core_labelled.unionByName(border)
    return (
        wp.select("latitude", "longitude")
        .join(labels, ["latitude", "longitude"], "left")
        .select(
            "latitude", "longitude",
            F.coalesce("label", F.lit(-1)).cast("int").alias("label"),
            F.coalesce("is_core", F.lit(False)).alias("is_core"),
        )
    )
