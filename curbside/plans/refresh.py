"""Full refresh: every stage from raw violations to the report, in dependency order.

Stages are written to a named run of the stage store; a stage whose folder
is complete (Spark's ``_SUCCESS`` marker) is read instead of recomputed, so a
refresh that stopped part-way resumes where it stopped.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from curbside.plans import jobs
from curbside.plans.context import RUN_CONF, Pipeline
from curbside.sources.stages import INPUT_STATE_CONF, INPUT_TABLES, input_fingerprint

# Stages in dependency order: (stage name, job that builds it).
REFRESH_ORDER = [
    ("parking_clean", jobs.clean_violations),
    ("raw_quality_report", jobs.raw_quality_report),
    ("quarantine", jobs.quarantine_bad_rows),
    ("hotspots", jobs.hotspot_detection),
    ("center_validation", jobs.center_validation),
    ("geo_lookup_merged", jobs.geo_cache_merge),
    ("hotspots_geo_enriched", jobs.hotspots_geo_enriched),
    ("hotspots_geo_refreshed", jobs.hotspot_geo_refresh),
    ("enforcement_priority", jobs.enforcement_priority),
    ("junction_hourly", jobs.junction_hourly),
    ("hourly_counts", jobs.hourly_counts),
    ("forecast_features", jobs.forecast_features),
    ("model_metrics", jobs.train_forecaster),
    ("baseline_comparison", jobs.baseline_comparison),
    ("feature_importance", jobs.feature_importance),
    ("forecast_grid", jobs.forecast_grid),
    ("predictions_7day", jobs.forecast_7day),
    ("deployment_schedule", jobs.deployment_schedule),
    ("deployment_schedule_model", jobs.deployment_schedule_model),
    ("cii_scores", jobs.cii_scores),
    ("epi_rankings", jobs.epi_rankings),
    ("epi_rankings_model", jobs.epi_rankings_model),
    ("roi_simulation", jobs.roi_simulation),
    ("before_after_simulation", jobs.before_after_simulation),
    ("predictive_alerts", jobs.predictive_alerts),
    ("predictive_alerts_model", jobs.predictive_alerts_model),
    ("sensitivity_analysis", jobs.sensitivity_analysis),
    ("enforcement_mode", jobs.enforcement_mode),
]


def run_full_refresh(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Run every stage, then write the report; returns one row per stage with its status.

    ``run`` names the resumable run (default: derived from the input folder),
    so calling this again after a stop reuses every completed stage.
    """
    run = run or "refresh-" + hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    previous = spark.conf.get(RUN_CONF, None)
    spark.conf.set(RUN_CONF, run)
    spark.conf.set(INPUT_STATE_CONF, input_fingerprint(spark, data_dir, INPUT_TABLES))
    try:
        p = Pipeline(spark, data_dir)
        # Asked before anything runs: an early job may build a later job's stage.
        done = {name: p.store.done(name) for name, _ in REFRESH_ORDER}
        status = []
        for name, job in REFRESH_ORDER:
            job(spark, data_dir)
            status.append((name, "resumed" if done[name] else "computed", p.store.path(name)))
        report_done = p.store.done("dashboard_report")
        if not report_done:
            from curbside.sources.stages import write_json_record

            write_json_record(jobs.dashboard_report(spark, data_dir), p.store.path("dashboard_report"))
        status.append(("dashboard_report", "resumed" if report_done else "computed", p.store.path("dashboard_report")))
    finally:
        spark.conf.unset(INPUT_STATE_CONF)
        if previous is None:
            spark.conf.unset(RUN_CONF)
        else:
            spark.conf.set(RUN_CONF, previous)
    return spark.createDataFrame(status, "stage string, status string, path string")
