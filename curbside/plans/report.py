"""The dashboard report: one nested record with eighteen sections.

Each section is a small or capped, ordered stage table folded into one array of
structs (``collect_list`` of at most the cap, sorted by an explicit order
key), so no section carries more than its cap through a single task.  The
full tables stay in the stage store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.frames import with_scalars
from curbside.operators import profiles
from curbside.operators.alerts import predictive_alerts
from curbside.plans.context import Pipeline

CAPS = {
    "hotspots": 50,
    "enforcement_priority": 20,
    "predictive_alerts": 20,
    "vehicle_breakdown": 10,
    "forecast_junctions": 5,
    "per_hotspot": 50,
    "hourly_pattern": 240,
}


def _section(df: DataFrame, name: str, order: list, cap: int | None) -> DataFrame:
    """Fold the first ``cap`` rows of ``df`` (by ``order``) into one array column ``name``.

    No cap is for tables whose size does not follow the input: one row per day,
    or per forecast hour of five junctions.
    """
    ranked = df.withColumn("_pos", F.row_number().over(Window.orderBy(*order)))
    if cap is not None:
        ranked = ranked.filter(F.col("_pos") <= cap)
    payload = [c for c in df.columns]
    return ranked.agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct(F.col("_pos"), F.struct(*payload).alias("v")))), lambda s: s["v"]
        ).alias(name)
    )


def report_bundle(p: Pipeline) -> DataFrame:
    """Assemble the report from the pipeline's stage tables."""
    from curbside.plans import jobs

    spark, d = p.spark, p.data_dir
    clean = p.clean()
    hot = p.enriched()
    meta = profiles.dataset_summary(clean, p.hotspots()).select(F.struct("*").alias("meta"))
    metrics = jobs.train_forecaster(spark, d).select(F.struct("*").alias("model_metrics"))
    preds = p.predictions().join(F.broadcast(p.schedule_junctions()), "junction_name", "left_semi").select(
        "junction_name", "date", "day_name", "hour", "predicted_violations"
    )
    sched = jobs.deployment_schedule_model(spark, d).filter(F.col("officers_needed") >= 1)
    alerts = predictive_alerts(p.predictions().select(
        "junction_name", "date", "day_name", "hour", "predicted_violations"), profiles.alert_thresholds(clean))
    sections = [
        meta,
        metrics,
        _section(hot, "hotspots", [F.desc("risk_score"), "cluster_id"], CAPS["hotspots"]),
        _section(p.station_priority(), "enforcement_priority", ["priority_rank"], CAPS["enforcement_priority"]),
        _section(jobs.junction_hourly(spark, d), "hourly_pattern", ["junction_name", "hour"], CAPS["hourly_pattern"]),
        _section(preds, "predictions", ["junction_name", "date", "hour"], CAPS["forecast_junctions"] * 168),
        _section(profiles.vehicle_type_counts(clean), "vehicle_breakdown", [F.desc("violations"), "vehicle_type"],
                 CAPS["vehicle_breakdown"]),
        _section(profiles.daily_trend(clean), "daily_trend", ["date"], None),
        _section(jobs.cii_with_mode(spark, d), "cii_scores", [F.desc("CII"), "cluster_id"], CAPS["per_hotspot"]),
        _section(jobs.epi_rankings_model(spark, d), "epi_rankings", ["rank"], CAPS["per_hotspot"]),
        _section(jobs.roi_simulation(spark, d), "roi_simulation", [F.desc("expected_relief_pct"), "cluster_id"],
                 CAPS["per_hotspot"]),
        _section(jobs.before_after_simulation(spark, d), "before_after_simulation", [F.desc("improvement_pct"),
                                                                                      "cluster_id"], 10),
        _section(alerts, "predictive_alerts", [F.desc("predicted_violations"), "junction_name", "date", "hour"],
                 CAPS["predictive_alerts"]),
        _section(sched, "deployment_schedule", ["date", "hour", F.desc("officers_needed"), "junction_name"],
                 None),
        _section(jobs.feature_importance(spark, d), "feature_importance", [F.desc("importance"), "feature"], 23),
        _section(jobs.center_validation(spark, d), "center_validation", [F.desc("divergence"), "cluster_id"],
                 CAPS["per_hotspot"]),
        _section(jobs.sensitivity_analysis(spark, d), "sensitivity_analysis", ["perturbed_feature", "perturbation"], 6),
        _section(jobs.baseline_comparison(spark, d), "baseline_comparison", ["Method"], 3),
    ]
    out = sections[0]
    for s in sections[1:]:
        out = with_scalars(out, s)
    return out
