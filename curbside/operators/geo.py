"""Road attributes: the coordinate-keyed lookup and hotspot enrichment.

Coordinates are keyed as integers (degrees x 10,000) so joins never compare
floats or formatted text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.frames import with_scalars

from curbside.functions.expressions import capacity_loss, round_half_even
from curbside.sources.tables import format_e4, geo_key_columns

DEFAULT_ROAD_CLASS = "local"
DEFAULT_POI_TYPE = "none"
DEFAULT_POI_DISTANCE_M = 500.0

MERGED_COLUMNS = ["lat_e4", "lon_e4", "geo_key", "road_class", "nearby_poi_type", "poi_distance_m", "source"]


def merge_geo_attributes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored lookup plus newly fetched keys; stored entries are never replaced.

    ``stored`` and ``incoming`` carry ``geo_key`` text.  For a new key the
    earliest fetch wins (exact repeats count once; then the smallest
    road_class, then poi_distance_m, nulls last).  One aggregate per key, with
    partial aggregation, picks the winner without a window.
    """
    s = geo_key_columns(stored).groupBy("lat_e4", "lon_e4").agg(
        F.min(F.struct("geo_key", "road_class", "nearby_poi_type", "poi_distance_m")).alias("r")
    )
    s = s.select("lat_e4", "lon_e4", "r.road_class", "r.nearby_poi_type", "r.poi_distance_m", F.lit("stored").alias("source"))
    inc = geo_key_columns(incoming).groupBy("lat_e4", "lon_e4").agg(
        F.min(
            F.struct(
                "fetched_at",
                F.col("road_class").isNull().alias("rc_null"),
                "road_class",
                F.col("poi_distance_m").isNull().alias("pd_null"),
                "poi_distance_m",
                "nearby_poi_type",
            )
        ).alias("r")
    )
    inc = inc.select(
        "lat_e4", "lon_e4", "r.road_class", "r.nearby_poi_type", "r.poi_distance_m", F.lit("incoming").alias("source")
    )
    new = inc.join(s.select("lat_e4", "lon_e4"), ["lat_e4", "lon_e4"], "left_anti")
    merged = s.unionByName(new).filter(F.col("lat_e4").isNotNull() & F.col("lon_e4").isNotNull())
    return merged.withColumn(
        "geo_key", F.concat(format_e4(F.col("lat_e4")), F.lit("_"), format_e4(F.col("lon_e4")))
    ).select(*MERGED_COLUMNS)


def enrich_hotspots(hotspots: DataFrame, geo: DataFrame, fill_null_fields: bool = False) -> DataFrame:
    """Attach road class, capacity loss, POI type and choke proximity to hotspots.

    ``geo`` has integer keys lat_e4 / lon_e4.  A centroid is looked up after
    rounding half-even to 4 decimals; an unmatched or null centroid takes
    ('local', 'none', 500 m).  With ``fill_null_fields`` a matched key whose
    road_class or distance is null takes the default for that field.
    """
    g = geo.select(
        F.col("lat_e4").alias("_la"), F.col("lon_e4").alias("_lo"),
        F.col("road_class").alias("_rc"), F.col("nearby_poi_type").alias("_pt"), F.col("poi_distance_m").alias("_pd"),
        F.lit(True).alias("_hit"),
    )
    h = hotspots.withColumn("_la", F.rint(F.col("centroid_lat") * 10000).cast("long")).withColumn(
        "_lo", F.rint(F.col("centroid_lon") * 10000).cast("long")
    )
    j = h.join(g, ["_la", "_lo"], "left")
    hit = F.col("_hit").isNotNull()
    if fill_null_fields:
        rc = F.coalesce("_rc", F.lit(DEFAULT_ROAD_CLASS))
        pt = F.coalesce("_pt", F.lit(DEFAULT_POI_TYPE))
        pd = F.coalesce("_pd", F.lit(DEFAULT_POI_DISTANCE_M))
    else:
        rc = F.when(hit, F.col("_rc")).otherwise(F.lit(DEFAULT_ROAD_CLASS))
        pt = F.when(hit, F.col("_pt")).otherwise(F.lit(DEFAULT_POI_TYPE))
        pd = F.when(hit, F.col("_pd")).otherwise(F.lit(DEFAULT_POI_DISTANCE_M))
    j = (
        j.withColumn("road_class", rc)
        .withColumn("nearby_poi_type", pt)
        .withColumn("poi_distance_m", pd)
        .withColumn("road_capacity_loss_factor", capacity_loss(F.col("road_class")))
        .withColumn("_p", F.lit(1.0) / (F.lit(1.0) + F.col("poi_distance_m")))
    )
    mm = j.agg(F.min("_p").alias("_pmin"), F.max("_p").alias("_pmax"))
    choke = F.when(
        F.col("_pmax") > F.col("_pmin"),
        round_half_even((F.col("_p") - F.col("_pmin")) / (F.col("_pmax") - F.col("_pmin")), 3),
    ).otherwise(F.lit(0.0))
    out = with_scalars(j, mm).withColumn("choke_proximity_score", choke)
    keep = [c for c in hotspots.columns] + [
        "road_class", "road_capacity_loss_factor", "nearby_poi_type", "choke_proximity_score",
    ]
    return out.select(*keep)
