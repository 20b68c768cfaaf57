"""Decision scores over hotspots: congestion impact, enforcement priority,
relief and speed estimates, enforcement mode and ranking stability.

All of these work on one row per hotspot, plus per-junction aggregates of
the clean facts joined by name; no operator here touches raw rows except
through a grouped aggregate.  Relief and speed figures are heuristics and are
flagged ``is_estimated_metric``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.expressions import (
    decimal_round,
    exact,
    is_peak_hour,
    officers_for,
    round_half_even,
    round_ratio,
    strip_ws,
)
from curbside.functions.frames import with_scalars

# Congestion Impact Index weights: density, junction type, peak share, severity, road capacity, choke.
CII_WEIGHTS = (0.25, 0.15, 0.15, 0.10, 0.20, 0.15)
# Enforcement Priority Index weights: violation density (VD), congestion impact (CI), forecast (FV).
EPI_WEIGHTS = {"VD": 0.50, "CI": 0.35, "FV": 0.15}
FIXED_CAMERA = "Fixed ANPR Camera / Signage Candidate"
MOBILE_PATROL = "Mobile Patrol Candidate"
MONITOR_ONLY = "Monitor Only"

CII_COLUMNS = [
    "cluster_id", "junction_name", "violation_count", "density_score", "junction_multiplier",
    "peak_hour_concentration", "vehicle_severity_avg", "road_capacity_score", "choke_score",
    "road_class", "nearby_poi_type", "CII", "CII_band", "is_estimated_metric",
]
EPI_COLUMNS = [
    "cluster_id", "rank", "junction_name", "EPI", "violation_density_norm", "congestion_impact_norm",
    "forecasted_violations_norm", "recommended_action",
]


def _dec(v: float) -> F.Column:
    """A literal weight as an exact DECIMAL."""
    return F.lit(str(v)).cast("decimal(10,4)")


def junction_multiplier(name: F.Column) -> F.Column:
    """1.0 for mid-block or unknown locations (lane loss), 1.8 for junctions (turning block)."""
    n = F.lower(strip_ws(name))
    return F.when(F.coalesce(n.isin("no junction", "unknown", ""), F.lit(True)), F.lit(1.0)).otherwise(F.lit(1.8))


def junction_activity(clean: DataFrame) -> DataFrame:
    """Per exact junction name: rows, peak-hour share and mean severity."""
    return clean.filter(F.col("junction_name").isNotNull()).groupBy("junction_name").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(is_peak_hour(F.col("hour"))).alias("_peak"),
        F.avg("violation_severity_score").alias("_sev"),
        F.sum(F.round(F.col("violation_severity_score") * 10).cast("long")).alias("_sev10"),
    )


def congestion_index(enriched: DataFrame, clean: DataFrame) -> DataFrame:
    """Congestion Impact Index per hotspot, clipped to 0-100, with its band."""
    mx = enriched.agg(F.max("violation_count").alias("_mv"))
    act = junction_activity(clean).withColumnRenamed("junction_name", "top_junction")
    h = with_scalars(enriched, mx).join(act, "top_junction", "left")
    density = F.coalesce(round_ratio(F.lit(100) * F.col("violation_count"), F.col("_mv"), 1), F.lit(0.0))
    peak = F.coalesce(round_ratio(F.lit(100) * F.col("_peak"), F.col("_rows"), 1), F.lit(0.0))
    # Severity scores are sums of one-decimal weights, so the mean is a ratio of integers.
    sev = F.coalesce(round_ratio(F.col("_sev10"), F.lit(10) * F.col("_rows"), 2), F.lit(1.2))
    h = (
        h.withColumn("junction_name", F.col("top_junction"))
        .withColumn("density_score", density)
        .withColumn("junction_multiplier", junction_multiplier(F.col("top_junction")))
        .withColumn("peak_hour_concentration", peak)
        .withColumn("vehicle_severity_avg", sev)
        .withColumn("road_capacity_score", F.lit(100.0) * F.col("road_capacity_loss_factor"))
        .withColumn("choke_score", F.lit(100.0) * F.col("choke_proximity_score"))
    )
    # Every term is a rounded decimal, so the index is summed exactly in DECIMAL
    # and a half-way total (e.g. 45.65) rounds half-even without binary error.
    a, b, c, d, e, f = (_dec(w) for w in CII_WEIGHTS)
    raw = (
        a * exact(F.col("density_score"), 1)
        + b * (_dec(20) * exact(F.col("junction_multiplier"), 1))
        + c * exact(F.col("peak_hour_concentration"), 1)
        + d * (_dec(20) * exact(F.col("vehicle_severity_avg"), 2))
        + e * (_dec(100) * exact(F.col("road_capacity_loss_factor"), 2))
        + f * (_dec(100) * exact(F.col("choke_proximity_score"), 3))
    )
    cii = decimal_round(F.least(F.greatest(raw, _dec(0)), _dec(100)), 1)
    h = h.withColumn("CII", cii)
    band = (
        F.when(F.col("CII") <= 20, "Low").when(F.col("CII") <= 40, "Medium").when(F.col("CII") <= 70, "High")
        .otherwise("Critical")
    )
    return h.withColumn("CII_band", band).withColumn("is_estimated_metric", F.lit(True)).select(*CII_COLUMNS)


def forecast_totals(forecast: DataFrame) -> DataFrame:
    """Sum of forecast violations per junction."""
    return forecast.groupBy("junction_name").agg(F.sum("predicted_violations").alias("_fsum"))


def priority_index(cii: DataFrame, enriched: DataFrame, forecast: DataFrame | None) -> DataFrame:
    """Enforcement Priority Index per hotspot, ranked, with a deployment recommendation.

    ``forecast`` has junction_name and predicted_violations; without one the
    forecast term is 50 for every hotspot.
    """
    prof = enriched.select("cluster_id", "peak_day", "peak_hour", "top_vehicle_type", "top_violation")
    h = cii.join(prof, "cluster_id")
    if forecast is not None:
        h = h.join(forecast_totals(forecast), "junction_name", "left").withColumn("_fsum", F.coalesce("_fsum", F.lit(0)))
    mx = h.agg(F.max("violation_count").alias("_mv"), F.max("_fsum").alias("_mf")) if forecast is not None else h.agg(
        F.max("violation_count").alias("_mv")
    )
    h = with_scalars(h, mx)
    vd = F.coalesce(round_ratio(F.lit(100) * F.col("violation_count"), F.col("_mv"), 1), F.lit(0.0))
    if forecast is not None:
        fv = F.coalesce(round_ratio(F.lit(100) * F.col("_fsum"), F.col("_mf"), 1), F.lit(0.0))
    else:
        fv = F.lit(50.0)
    h = (
        h.withColumn("violation_density_norm", vd)
        .withColumn("congestion_impact_norm", F.col("CII"))
        .withColumn("forecasted_violations_norm", fv)
    )
    epi = (
        _dec(EPI_WEIGHTS["VD"]) * exact(F.col("violation_density_norm"), 1)
        + _dec(EPI_WEIGHTS["CI"]) * exact(F.col("congestion_impact_norm"), 1)
        + _dec(EPI_WEIGHTS["FV"]) * exact(F.col("forecasted_violations_norm"), 1)
    )
    h = h.withColumn("EPI", decimal_round(epi, 1))
    h = h.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("EPI"), F.asc("cluster_id"))).cast("int"))
    n = officers_for(F.col("violation_count"), 2000, 1, 6)
    action = F.format_string(
        "Deploy %d officers, %s %d:00-%d:00, focus on %s %s",
        n, F.col("peak_day"), F.col("peak_hour"), F.col("peak_hour") + 2, F.col("top_vehicle_type"),
        F.lower(F.col("top_violation")),
    )
    return h.withColumn("recommended_action", action).select(*EPI_COLUMNS)


def relief_estimate(cii: DataFrame) -> DataFrame:
    """Diminishing-returns congestion relief (max 45%) and officers required."""
    mx = cii.agg(F.max("violation_count").alias("_mv"))
    h = with_scalars(cii, mx)
    w = F.when(
        F.log1p(F.col("_mv")) > 0,
        F.log1p(F.col("violation_count")) / F.log1p(F.col("_mv")) * F.col("CII") * F.col("junction_multiplier"),
    ).otherwise(F.lit(0.0))
    h = h.withColumn("_w", w)
    h = with_scalars(h, h.agg(F.max("_w").alias("_mw")))
    relief = F.when(F.col("_mw") > 0, round_half_even(F.lit(45.0) * F.col("_w") / F.col("_mw"), 1)).otherwise(F.lit(0.0))
    return h.select(
        "cluster_id", "junction_name", "violation_count", "CII", relief.alias("expected_relief_pct"),
        officers_for(F.col("violation_count"), 2000, None, 10).alias("officers_required"),
        F.lit(True).alias("is_estimated_metric"),
    )


def speed_estimate(cii: DataFrame, enriched: DataFrame, clean: DataFrame, k: int = 10) -> DataFrame:
    """Current and post-enforcement peak-hour speeds for the k hotspots with the highest CII."""
    top = cii.orderBy(F.desc("CII"), F.asc("cluster_id")).limit(k).join(
        enriched.select("cluster_id", "peak_hour"), "cluster_id"
    )
    counts = clean.filter(F.col("junction_name").isNotNull() & F.col("hour").isNotNull()).groupBy(
        "junction_name", "hour"
    ).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumnRenamed("hour", "peak_hour")
    h = top.join(counts, ["junction_name", "peak_hour"], "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    f = F.lit(0.8) * F.col("junction_multiplier") * F.sqrt(F.greatest(F.col("_n"), F.lit(1)).cast("double"))
    cur = F.greatest(F.lit(35.0) - f, F.lit(5.0))
    h = h.withColumn("_cur", cur)
    h = h.withColumn("_pred", F.greatest(F.lit(35.0) - f / 4, F.col("_cur")))
    gain = F.lit(100.0) * (F.col("_pred") - F.col("_cur")) / F.greatest(F.col("_cur"), F.lit(1.0))
    return h.select(
        "cluster_id", "junction_name", "peak_hour", F.col("_n").cast("long").alias("violations_at_peak"),
        round_half_even(F.col("_cur"), 1).alias("current_speed_kmh"),
        round_half_even(F.col("_pred"), 1).alias("predicted_speed_kmh"),
        round_half_even(gain, 1).alias("improvement_pct"),
        F.lit(True).alias("is_estimated_metric"),
    )


def enforcement_mode(cii: DataFrame, clean: DataFrame, chronic: float = 0.6, max_hour_std: float = 4.0) -> DataFrame:
    """Fixed camera for chronic, regular spots; mobile patrol for the top CII quartile; else monitor."""
    from curbside.operators.profiles import junction_chronicity

    chron = junction_chronicity(clean).select(
        F.col("junction_name"), F.col("chronicity").alias("_chr"), F.col("hour_std").alias("_hstd")
    )
    p75 = cii.agg(F.percentile("CII", 0.75).alias("_p75"))
    h = with_scalars(cii.join(chron, "junction_name", "left"), p75)
    h = h.withColumn("_chr", F.coalesce("_chr", F.lit(0.0))).withColumn("_hstd", F.coalesce("_hstd", F.lit(0.0)))
    fixed = (F.col("_chr") > chronic) & (F.col("_hstd") < max_hour_std)
    mobile = F.col("CII") >= F.col("_p75")
    mode = F.when(fixed, FIXED_CAMERA).when(mobile, MOBILE_PATROL).otherwise(MONITOR_ONLY)
    chr_txt = F.format_number(F.col("_chr"), 2)
    hstd_txt = F.format_number(F.col("_hstd"), 2)
    reason = (
        F.when(
            fixed,
            F.concat(F.lit("Active on "), F.format_number(F.col("_chr") * 100, 1), F.lit("% of days (chronicity "),
                     chr_txt, F.lit(") with hour spread "), hstd_txt, F.lit(" h: a recurring, predictable spot.")),
        )
        .when(
            mobile,
            F.concat(F.lit("CII "), F.format_number(F.col("CII"), 1), F.lit(" is at or above the 75th percentile "),
                     F.format_number(F.col("_p75"), 1), F.lit(" but chronicity "), chr_txt,
                     F.lit(" / hour spread "), hstd_txt, F.lit(" h is not regular enough for a fixed camera.")),
        )
        .otherwise(
            F.concat(F.lit("Chronicity "), chr_txt, F.lit(", hour spread "), hstd_txt, F.lit(" h and CII "),
                     F.format_number(F.col("CII"), 1), F.lit(" below the 75th percentile "),
                     F.format_number(F.col("_p75"), 1), F.lit(": keep under observation."))
        )
    )
    return h.select("cluster_id", "junction_name", mode.alias("enforcement_mode"), reason.alias("reason_string"))


def weight_sensitivity(epi: DataFrame, delta: float = 0.2, k: int = 10) -> DataFrame:
    """Overlap of the top-k by perturbed EPI weights with the base top-k (by rounded EPI).

    The six scenarios are generated per hotspot with ``explode`` and ranked
    in a window partitioned by scenario, over one row per hotspot each.
    """
    cols = {"VD": "violation_density_norm", "CI": "congestion_impact_norm", "FV": "forecasted_violations_norm"}
    scen = []
    for feat, w in EPI_WEIGHTS.items():
        for c, label in ((-delta, f"-{round(delta * 100)}%"), (delta, f"{round(delta * 100)}%")):
            new = w * (1 + c)
            ws = {f: (new if f == feat else v + (w - new) * v / (1 - w)) for f, v in EPI_WEIGHTS.items()}
            scen.append(
                F.struct(
                    F.lit(feat).alias("perturbed_feature"), F.lit(label).alias("perturbation"),
                    F.lit(new).alias("new_w"), *[F.lit(ws[f]).alias("w_" + f) for f in cols],
                )
            )
    base = epi.orderBy(F.desc("EPI"), F.asc("cluster_id")).limit(k).select("cluster_id", F.lit(True).alias("_base"))
    s = epi.select("cluster_id", *cols.values(), F.explode(F.array(*scen)).alias("s")).select("*", "s.*").drop("s")
    score = sum(F.col("w_" + f) * F.col(c) for f, c in cols.items())
    s = s.withColumn("_score", score)
    w = Window.partitionBy("perturbed_feature", "perturbation").orderBy(F.desc("_score"), F.asc("cluster_id"))
    topk = s.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
    j = topk.join(F.broadcast(base), "cluster_id", "left")
    out = j.groupBy("perturbed_feature", "perturbation", "new_w").agg(
        F.count_if(F.col("_base").isNotNull()).cast("int").alias("top10_overlap")
    )
    return out.select(
        "perturbed_feature", "perturbation", round_half_even(F.col("new_w"), 3).alias("new_weight"), "top10_overlap",
        F.concat((F.col("top10_overlap") * 10).cast("string"), F.lit("%")).alias("stability_score"),
    )
