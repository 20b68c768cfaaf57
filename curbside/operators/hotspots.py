"""Hotspot profiles: per junction and per density cluster.

A profile is one hash aggregate keyed by the hotspot: mean position, count,
mean policing presence and the modal station, vehicle, violation, hour and
day.  Partial aggregation runs before the shuffle, so a hot key such as the
mid-block tag sends one partial row per task, not its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.frames import with_scalars

from curbside.functions.expressions import decimal_round, round_half_even, round_ratio
from curbside.operators import spatial
from curbside.operators.clean import named_located
from curbside.sources.stages import ensure_checkpoint_dir

MIN_HOTSPOT_ROWS = 10

HOTSPOT_COLUMNS = [
    "cluster_id", "centroid_lat", "centroid_lon", "violation_count", "center_count_mean",
    "top_junction", "top_police_station", "top_vehicle_type", "top_violation",
    "peak_hour", "peak_day", "risk_score",
]


def profile(rows: DataFrame, key: str, min_count: int = MIN_HOTSPOT_ROWS) -> DataFrame:
    """Profile groups of ``key`` holding at least ``min_count`` rows.

    Means of coordinates are taken in DECIMAL so they do not depend on the
    order in which partitions are combined.  Modes ignore nulls and take the
    smallest of tied values; an all-null mode becomes 'Unknown' or 0.
    """
    agg = rows.groupBy(key).agg(
        F.avg(F.col("latitude").cast("decimal(20,10)")).alias("_lat"),
        F.avg(F.col("longitude").cast("decimal(20,10)")).alias("_lon"),
        F.count(F.lit(1)).alias("violation_count"),
        F.avg(F.col("center_count").cast("decimal(20,6)")).alias("_cc"),
        F.mode("police_station", True).alias("top_police_station"),
        F.mode("vehicle_type", True).alias("top_vehicle_type"),
        F.mode("primary_violation", True).alias("top_violation"),
        F.mode("hour", True).alias("peak_hour"),
        F.mode("day_of_week", True).alias("peak_day"),
    )
    return agg.filter(F.col("violation_count") >= min_count).select(
        key,
        decimal_round(F.col("_lat"), 6).alias("centroid_lat"),
        decimal_round(F.col("_lon"), 6).alias("centroid_lon"),
        F.col("violation_count").cast("long"),
        F.coalesce(decimal_round(F.col("_cc"), 2), F.lit(0.0)).alias("center_count_mean"),
        F.coalesce("top_police_station", F.lit("Unknown")).alias("top_police_station"),
        F.coalesce("top_vehicle_type", F.lit("Unknown")).alias("top_vehicle_type"),
        F.coalesce("top_violation", F.lit("Unknown")).alias("top_violation"),
        F.coalesce("peak_hour", F.lit(0)).cast("int").alias("peak_hour"),
        F.coalesce("peak_day", F.lit("Unknown")).alias("peak_day"),
    )


def with_share_of_max(df: DataFrame, col: str, out: str, scale: int = 100, decimals: int = 1) -> DataFrame:
    """out = scale * col / max(col) over the whole table for an integer column, rounded half-even.

    The maximum is a one-row aggregate joined back by broadcast, so the
    table is never funnelled through a single-partition window.
    """
    mx = df.agg(F.max(col).alias("_mx"))
    v = F.coalesce(round_ratio(F.lit(scale) * F.col(col), F.col("_mx"), decimals), F.lit(0.0))
    return with_scalars(df, mx).withColumn(out, v).drop("_mx")


def junction_hotspots(clean: DataFrame, min_count: int = MIN_HOTSPOT_ROWS) -> DataFrame:
    """Named junctions with at least ``min_count`` located rows, profiled and risk-scored."""
    # One row per junction, stored so the maximum does not aggregate the clean table again.
    ensure_checkpoint_dir(clean.sparkSession)
    prof = profile(named_located(clean), "junction_name", min_count).checkpoint()
    return with_share_of_max(prof, "violation_count", "risk_score")


def cluster_profiles(labelled_rows: DataFrame, min_count: int = MIN_HOTSPOT_ROWS) -> DataFrame:
    """Profile each density cluster (noise excluded), named after its modal station."""
    rows = labelled_rows.filter(F.col("label") >= 0)
    prof = profile(rows, "label", min_count)
    return prof.withColumn("top_junction", F.concat(F.lit("Cluster near "), F.col("top_police_station")))


def assemble_hotspots(named: DataFrame, clusters: DataFrame) -> DataFrame:
    """Junction hotspots then cluster hotspots, one id space, risk-scored together.

    cluster_id numbers junctions alphabetically from 0, then clusters by label
    (labels already follow the clusters' smallest core id).  The numbering
    window runs over one row per hotspot only.
    """
    from pyspark.sql import Window

    n = named.select(
        F.lit(0).alias("_grp"), F.col("junction_name").alias("_ord_s"), F.lit(0).alias("_ord_i"),
        F.col("junction_name").alias("top_junction"), *[c for c in _PROFILE_VALUES],
    )
    c = clusters.select(
        F.lit(1).alias("_grp"), F.lit(None).cast("string").alias("_ord_s"), F.col("label").alias("_ord_i"),
        "top_junction", *[c for c in _PROFILE_VALUES],
    )
    # One row per hotspot, stored so numbering and scoring do not profile twice.
    ensure_checkpoint_dir(named.sparkSession)
    both = n.unionByName(c).checkpoint()
    w = Window.orderBy("_grp", "_ord_s", "_ord_i")
    numbered = both.withColumn("cluster_id", (F.row_number().over(w) - 1).cast("int"))
    scored = with_share_of_max(numbered, "violation_count", "risk_score")
    return scored.select(*HOTSPOT_COLUMNS)


_PROFILE_VALUES = [
    "centroid_lat", "centroid_lon", "violation_count", "center_count_mean",
    "top_police_station", "top_vehicle_type", "top_violation", "peak_hour", "peak_day",
]


def coverage_divergence(hotspots: DataFrame, margin: float = 0.2) -> DataFrame:
    """Violation load against policing presence, each scaled by its maximum."""
    mx = hotspots.agg(F.max("violation_count").alias("_mv"), F.max("center_count_mean").alias("_mc"))
    h = with_scalars(hotspots, mx)
    dn = F.when(F.col("_mv") > 0, F.col("violation_count") / F.col("_mv")).otherwise(F.lit(0.0))
    cn = F.when(F.col("_mc") > 0, F.col("center_count_mean") / F.col("_mc")).otherwise(F.lit(0.0))
    out = h.withColumn("density_norm", dn).withColumn("center_norm", cn)
    out = out.withColumn("divergence", F.col("density_norm") - F.col("center_norm"))
    status = (
        F.when(F.col("divergence") > margin, "Under-policed Hotspot")
        .when(F.col("divergence") < -margin, "Over-policed Easy Spot")
        .otherwise("Balanced")
    )
    return out.withColumn("status", status).select(
        "cluster_id", "top_junction", "violation_count", "center_count_mean",
        "density_norm", "center_norm", "divergence", "status",
    )


def hotspot_markers(hotspots: DataFrame, k: int = 15) -> DataFrame:
    """Top-k hotspots by risk with marker colour and size for the map."""
    mx = hotspots.agg(F.max("violation_count").alias("_mv"))
    top = hotspots.orderBy(F.desc("risk_score"), F.asc("cluster_id")).limit(k)
    radius = F.lit(8.0) + F.lit(17.0) * F.col("violation_count") / F.col("_mv")
    radius = F.least(F.greatest(radius, F.lit(8.0)), F.lit(25.0))
    color = F.when(F.col("risk_score") > 70, "red").when(F.col("risk_score") >= 40, "orange").otherwise("yellow")
    return with_scalars(top, mx).select(
        "cluster_id", "top_junction", "centroid_lat", "centroid_lon", "violation_count", "risk_score",
        color.alias("color"), radius.alias("radius"),
    )


OVERLAP_COLUMNS = [
    "junction_name", "junction_violations", "cluster_label", "cluster_violations",
    "core_violations_within", "nearest_core_km",
]


def junction_cluster_overlap(
    junctions: DataFrame, labelled: DataFrame, eps_km: float = spatial.EPS_KM
) -> DataFrame:
    """Named junction hotspots that lie inside or next to a density cluster.

    ``junctions`` are junction hotspots (name, centroid, violation count);
    ``labelled`` are the clustered mid-block violations (latitude, longitude,
    label, is_core).  A junction overlaps a cluster when its centroid is
    within ``eps_km`` of one of the cluster's core points: the two views then
    describe one hotspot and should be merged.  Per (junction, cluster): the
    junction's and the cluster's violations, the violations at core points
    within reach and the nearest core distance (km, 3 decimals).
    """
    clustered = labelled.filter(F.col("label") >= 0)
    sizes = clustered.groupBy(F.col("label").alias("cluster_label")).agg(
        F.count(F.lit(1)).alias("cluster_violations")
    )
    cores = clustered.filter(F.col("is_core")).groupBy("latitude", "longitude", "label").agg(
        F.count(F.lit(1)).alias("w")
    )
    centres = junctions.select(
        "junction_name", F.col("violation_count").alias("junction_violations"),
        F.col("centroid_lat").alias("latitude"), F.col("centroid_lon").alias("longitude"),
    )
    near = spatial.radius_pairs(centres, cores, eps_km)
    per = near.groupBy("junction_name", "junction_violations", F.col("r_label").alias("cluster_label")).agg(
        F.sum("r_w").alias("core_violations_within"), F.min("distance_km").alias("_d")
    )
    return per.join(sizes, "cluster_label").select(
        "junction_name",
        F.col("junction_violations").cast("long"),
        F.col("cluster_label").cast("int"),
        F.col("cluster_violations").cast("long"),
        F.col("core_violations_within").cast("long"),
        round_half_even(F.col("_d"), 3).alias("nearest_core_km"),
    )
