"""Jobs: one function per product table, each taking (spark, data_dir).

``data_dir`` is a folder holding ``violations.parquet`` and, for the geo jobs,
``geo_attributes.parquet`` / ``geo_incoming.parquet``.  Every job returns a
DataFrame.  Jobs that produce a stage table write it once to the stage store
(see ``curbside.sources.stages``) and return the stored copy, so later jobs of
the same session reuse it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators import clean as clean_ops
from curbside.operators import features as feat
from curbside.operators import forecast as fc
from curbside.operators import geo, hotspots, junctions, offenders, patrols, profiles, quality, sampling, scoring, spatial, stations
from curbside.plans.context import Pipeline
from curbside.sources import stages
from curbside.sources.tables import read_geo_incoming, read_optional, GEO_ATTRIBUTES_SCHEMA

SAMPLE_CAP = 15000
SAMPLE_SEED = 42


# -- cleaning, quality ---------------------------------------------------------
def clean_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, approved, feature-enriched violations (the parking_clean table)."""
    return Pipeline(spark, data_dir).clean()


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each defect in the raw export, written as the quality report table."""
    p = Pipeline(spark, data_dir)
    return p.stage("raw_quality_report", lambda: quality.raw_quality_report(p.raw()))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows no job can place in time or space (or with unknown status), with reasons.

    Writes the quarantined rows and the remaining rows as two stage tables.
    """
    p = Pipeline(spark, data_dir)
    bad = p.stage("quarantine", lambda: quality.split_quarantine(p.raw())[0])
    p.stage("quarantine_remaining", lambda: quality.split_quarantine(p.raw())[1])
    return bad


def duplicate_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids on several rows: exact re-exports versus conflicting versions."""
    return quality.duplicate_record_report(Pipeline(spark, data_dir).raw())


def stage_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table written as a stage (overwrite) and read back by declared schema."""
    p = Pipeline(spark, data_dir)
    c = clean_ops.clean_violations(p.raw())
    path = p.store.path("roundtrip/parking_clean")
    stages.write_stage(c, path)
    back = stages.read_stage(spark, path, c.schema)
    return back.select("id", "created_datetime", "date", "unactioned_violation", "violation_list",
                       "violation_severity_score")


# -- hotspots -------------------------------------------------------------------
def junction_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named junctions with at least ten located violations, profiled and risk-scored."""
    return hotspots.junction_hotspots(Pipeline(spark, data_dir).clean())


def radius_neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations within 500 m of each located mid-block violation, and the pair total."""
    pts = Pipeline(spark, data_dir).midblock().select("id", "latitude", "longitude")
    return spatial.radius_neighbor_counts(pts)


def dbscan_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density-cluster label and core flag of every located mid-block violation."""
    return Pipeline(spark, data_dir).dbscan_labels()


def density_cluster_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each density cluster with at least ten rows."""
    prof = Pipeline(spark, data_dir).cluster_profiles()
    return prof.select(
        "label", "top_junction", "centroid_lat", "centroid_lon", "violation_count", "center_count_mean",
        "top_police_station", "top_vehicle_type", "top_violation", "peak_hour", "peak_day",
    )


def hotspot_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """All hotspots (named junctions, then density clusters), written as the hotspots table."""
    return Pipeline(spark, data_dir).hotspots()


def sample_cap_unnamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded sample of at most 15,000 mid-block points used by the capped clustering path."""
    p = Pipeline(spark, data_dir)
    return sampling.seeded_sample(p.midblock(), SAMPLE_CAP, SAMPLE_SEED).select(
        "id", "latitude", "longitude", "police_station"
    )


def sampled_density_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density clusters of the capped sample only, profiled like full clusters."""
    p = Pipeline(spark, data_dir)
    sample = p.stage("midblock_sample", lambda: sampling.seeded_sample(p.midblock(), SAMPLE_CAP, SAMPLE_SEED))
    labels = spatial.dbscan_coordinates(sample.select("id", "latitude", "longitude"))
    rows = sample.join(labels.select("latitude", "longitude", "label"), ["latitude", "longitude"])
    prof = hotspots.cluster_profiles(rows)
    return prof.select("label", "top_junction", "centroid_lat", "centroid_lon", "violation_count",
                       "top_police_station")


def center_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation load against policing presence per hotspot."""
    p = Pipeline(spark, data_dir)
    return p.stage("center_validation", lambda: hotspots.coverage_divergence(p.hotspots()))


def junction_cluster_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named junction hotspots within 500 m of a density cluster's core points (duplicate hotspots to merge)."""
    p = Pipeline(spark, data_dir)
    named = hotspots.profile(clean_ops.named_located(p.clean()), "junction_name")
    return hotspots.junction_cluster_overlap(named, p.dbscan_labels())


def hotspot_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen riskiest hotspots with map marker colour and size."""
    return hotspots.hotspot_markers(Pipeline(spark, data_dir).hotspots())


def heat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located violations counted per grid square (floor of degrees / cell size), for the density map."""
    return profiles.heat_grid(Pipeline(spark, data_dir).clean())


# -- geo --------------------------------------------------------------------------
def geo_lookup_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored road lookup as integer-keyed rows."""
    return Pipeline(spark, data_dir).geo_stored()


def geo_cache_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored lookup plus new keys from the incoming fetches, written to a new location."""
    p = Pipeline(spark, data_dir)

    def build():
        stored = read_optional(spark, p.path("geo_attributes"), GEO_ATTRIBUTES_SCHEMA)
        return geo.merge_geo_attributes(stored, read_geo_incoming(spark, p.path("geo_incoming")))

    return p.stage("geo_lookup_merged", build)


def hotspots_geo_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotspots with road class, capacity loss, nearby POI type and choke proximity from the stored lookup."""
    return Pipeline(spark, data_dir).enriched()


def hotspot_geo_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge fetched attributes into the lookup, then enrich hotspots from the merged lookup."""
    p = Pipeline(spark, data_dir)
    merged = geo_cache_merge(spark, data_dir)
    enriched = p.stage(
        "hotspots_geo_refreshed", lambda: geo.enrich_hotspots(p.hotspots(), merged, fill_null_fields=True)
    )
    return enriched.select(
        "cluster_id", "top_junction", "centroid_lat", "centroid_lon", "road_class", "road_capacity_loss_factor",
        "nearby_poi_type", "choke_proximity_score",
    )


def top_risk_hotspots(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k hotspots with the highest risk score, ranked, with their peak times and road context."""
    e = Pipeline(spark, data_dir).enriched()
    top = e.orderBy(F.desc("risk_score"), F.asc("cluster_id")).limit(k)
    from pyspark.sql import Window

    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("risk_score"), F.asc("cluster_id"))))
    return ranked.select(
        F.col("rank").cast("int"), "cluster_id", "top_junction", "violation_count", "risk_score", "peak_hour",
        "peak_day", "road_class", "nearby_poi_type",
    )


# -- stations and profiles ---------------------------------------------------------
def enforcement_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per police station: caseload statistics, weighted priority score and rank, and recommended officers."""
    return Pipeline(spark, data_dir).station_priority()


def station_leaderboard(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k stations with the best priority rank, with score, caseload and recommended officers."""
    ep = Pipeline(spark, data_dir).station_priority()
    return ep.filter(F.col("priority_rank") <= k).select(
        "police_station", "priority_rank", "priority_score", "total_violations", "violations_per_officer",
        "recommended_officers",
    )


def station_junction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the share of the load at the junctions it owns that it files itself."""
    return stations.station_junction_coverage(Pipeline(spark, data_dir).clean())


def junction_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per hour of day at the ten busiest junctions (stage table for hourly patterns)."""
    p = Pipeline(spark, data_dir)
    return p.stage("junction_hourly", lambda: profiles.junction_hourly(p.clean()))


def station_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and hour of day: violations, unactioned ones and their share (half-even, 1 decimal)."""
    return stations.station_hour_profile(Pipeline(spark, data_dir).clean())


def station_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile of enforcement lag (hours) per station."""
    return stations.station_lag_percentiles(Pipeline(spark, data_dir).clean())


def approx_lag_quantiles_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of enforcement lag per station from a bounded-size quantile sketch."""
    return stations.approx_lag_quantiles(Pipeline(spark, data_dir).clean())


def approx_distinct_officers_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct filing officers per station from a HyperLogLog++ sketch (bounded memory per group)."""
    return stations.approx_distinct_officers(Pipeline(spark, data_dir).clean())


def officer_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per filing officer: violations, unactioned ones, distinct junctions and stations, mean lag."""
    return stations.officer_workload(Pipeline(spark, data_dir).clean())


def weekly_station_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per station and ISO week, with the change from the station's previous observed week."""
    return stations.weekly_station_trend(Pipeline(spark, data_dir).clean())


def unactioned_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily created and unactioned counts with the running unactioned backlog."""
    return profiles.unactioned_backlog_daily(Pipeline(spark, data_dir).clean())


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved violations per calendar day."""
    return profiles.daily_trend(Pipeline(spark, data_dir).clean())


def vehicle_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent vehicle types with their violation counts."""
    return profiles.vehicle_type_counts(Pipeline(spark, data_dir).clean())


def violation_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each normalised violation label, the rows carrying it, and its severity weight."""
    return profiles.violation_label_counts(Pipeline(spark, data_dir).clean())


def junction_weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per junction: violations in each (weekday, hour) cell and the cell's share of the junction."""
    return profiles.junction_weekday_hour_matrix(Pipeline(spark, data_dir).clean())


def junction_chronicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all observed days on which each junction is active, and the spread of its hours."""
    return profiles.junction_chronicity(Pipeline(spark, data_dir).clean())


def approx_junction_active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active days per junction from HyperLogLog++ sketches, and the resulting chronicity."""
    return profiles.approx_junction_active_days(Pipeline(spark, data_dir).clean())


def approx_top_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heaviest junctions with their violation counts, in one map-side combined aggregate."""
    return profiles.approx_top_junctions(Pipeline(spark, data_dir).clean())


def alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per junction, the median of its hourly counts over observed hours: the alert threshold."""
    return profiles.alert_thresholds(Pipeline(spark, data_dir).clean())


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row describing the clean table and the hotspots: counts, date range, stations, junctions."""
    p = Pipeline(spark, data_dir)
    return profiles.dataset_summary(p.clean(), p.hotspots())


# -- forecasting ----------------------------------------------------------------------
def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast target: violations per junction, date and hour at the twenty busiest junctions."""
    return Pipeline(spark, data_dir).hourly()


def junction_label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based junction ids in code-point order of the forecast junctions."""
    return feat.label_encoding(Pipeline(spark, data_dir).hourly())


def junction_target_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hourly row, its junction, junction-hour and junction-weekday count statistics."""
    return feat.target_encodings(Pipeline(spark, data_dir).hourly())


def daily_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per junction with trailing 3- and 7-day means and the previous observed day."""
    return feat.daily_lags(Pipeline(spark, data_dir).hourly())


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded 80/20 test flag of every hourly row, derived from the row key alone."""
    h = Pipeline(spark, data_dir).hourly()
    return h.select("junction_name", "date", "hour", feat.holdout_flags(h).alias("is_test"))


def latest_lag_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per junction, the lag features of its last observed hour, used to seed the forecast horizon."""
    h = Pipeline(spark, data_dir).hourly()
    return feat.latest_lag_state(h, feat.daily_lags(h), feat.junction_stats(h))


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The persisted 23-feature training table."""
    return Pipeline(spark, data_dir).features()


def forecast_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven-day hourly horizon of the forecast junctions with all model features."""
    return Pipeline(spark, data_dir).grid()


def train_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit (or reload) the forecaster, write metrics, baselines and importances; return the metrics row."""
    p = Pipeline(spark, data_dir)
    metrics = p.stage("model_metrics", lambda: fc.regression_metrics(p.scored()))
    p.stage("baseline_comparison", lambda: fc.baseline_comparison(p.scored()))
    p.stage("feature_importance", lambda: fc.feature_importance(p.model(), spark))
    record_path = p.store.path("model_metrics_record")
    if not stages.is_complete(spark, record_path):
        stages.write_json_record(_metrics_record(p), record_path)
    return metrics


def _metrics_record(p: Pipeline) -> DataFrame:
    m = p.stage("model_metrics", lambda: fc.regression_metrics(p.scored()))
    b = p.stage("baseline_comparison", lambda: fc.baseline_comparison(p.scored()))
    base = b.agg(
        F.sort_array(F.collect_list(F.struct(
            F.when(F.col("Method") == fc.BASELINE_METHODS[0], 0).when(F.col("Method") == fc.BASELINE_METHODS[1], 1)
            .otherwise(2).alias("_o"), "Method", "MAE"))).alias("_b"),
        F.max("improvement_pct").alias("improvement_pct"),
    )
    base = base.select(F.transform("_b", lambda s: F.struct(s["Method"].alias("Method"), s["MAE"].alias("MAE"))).alias(
        "baselines"), "improvement_pct")
    params = F.create_map(*[x for k, v in fc.MODEL_PARAMS.items() for x in (F.lit(k), F.lit(str(v)))])
    from curbside.functions.frames import with_scalars

    return with_scalars(m.select(F.struct(*fc.METRIC_COLUMNS).alias("metrics")), base).select(
        F.array(*[F.lit(f) for f in feat.FEATURES]).alias("features"), params.alias("model_params"), "metrics",
        "baselines", "improvement_pct",
    )


def model_metrics_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecaster's metrics record, written as one JSON document."""
    p = Pipeline(spark, data_dir)
    train_forecaster(spark, data_dir)
    return _metrics_record(p)


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test MAE of the junction-mean baseline, the 7-day moving average and the model, with the improvement."""
    p = Pipeline(spark, data_dir)
    return p.stage("baseline_comparison", lambda: fc.baseline_comparison(p.scored()))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted trees' feature importances, descending."""
    p = Pipeline(spark, data_dir)
    return p.stage("feature_importance", lambda: fc.feature_importance(p.model(), spark))


def forecast_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted counts, and the error, on the held-out test rows."""
    s = Pipeline(spark, data_dir).scored().filter(F.col("is_test"))
    return s.select(
        "junction_name", "date", "hour", F.col("violations").alias("actual"), "predicted",
        (F.col("predicted") - F.col("violations")).alias("error"),
    )


def forecast_7day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned hourly forecast for the next seven days (predictions_7day keeps all features)."""
    return Pipeline(spark, data_dir).predictions().select(
        "junction_name", "date", "day_name", "hour", "predicted_violations"
    )


def forecast_time_split_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train before a date cutoff with training-only encodings and fill values; test after it."""
    from curbside.operators.evaluation import time_split_evaluation

    return time_split_evaluation(Pipeline(spark, data_dir).hourly())


def forecast_backtest_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the forecaster at each Monday on earlier data only, and compare its error over the week with both baselines."""
    from curbside.operators.evaluation import weekly_backtest

    return weekly_backtest(Pipeline(spark, data_dir).hourly())


# -- schedules, alerts, decisions -----------------------------------------------------------
def _schedule(p: Pipeline, forecast: DataFrame) -> DataFrame:
    keep = forecast.join(F.broadcast(p.schedule_junctions()), "junction_name", "left_semi")
    from curbside.functions.expressions import officers_for

    return keep.select(
        "junction_name", "date", "day_name", "hour", "predicted_violations",
        officers_for(F.col("predicted_violations"), 20, None, 6).alias("officers_needed"),
    )


def deployment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Officers per forecast hour at the five busiest junctions (profile forecast)."""
    p = Pipeline(spark, data_dir)
    return p.stage("deployment_schedule", lambda: _schedule(p, p.stand_in()))


def deployment_schedule_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Officers per forecast hour at the five busiest junctions (learned forecast)."""
    p = Pipeline(spark, data_dir)
    return p.stage("deployment_schedule_model", lambda: _schedule(p, p.predictions()))


def top_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile forecast rows of the five junctions the schedule covers."""
    p = Pipeline(spark, data_dir)
    return p.stand_in().join(F.broadcast(p.schedule_junctions()), "junction_name", "left_semi")


def active_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled hours that need at least one officer, numbered in time order (busiest first within an hour)."""
    from pyspark.sql import Window

    s = deployment_schedule(spark, data_dir).filter(F.col("officers_needed") >= 1)
    w = Window.orderBy("date", "hour", F.desc("officers_needed"), "junction_name")
    return s.select(F.row_number().over(w).cast("int").alias("seq"), *s.columns)


def _alerts(p: Pipeline, forecast: DataFrame) -> DataFrame:
    from curbside.operators.alerts import predictive_alerts

    return predictive_alerts(forecast, profiles.alert_thresholds(p.clean()))


def predictive_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile-forecast hours above their junction's threshold (else the ten highest), with severity."""
    p = Pipeline(spark, data_dir)
    return p.stage("predictive_alerts", lambda: _alerts(p, p.stand_in()))


def predictive_alerts_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned-forecast hours above their junction's threshold (else the ten highest), with severity."""
    p = Pipeline(spark, data_dir)
    return p.stage("predictive_alerts_model", lambda: _alerts(p, p.predictions()))


def cii_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congestion Impact Index per hotspot (density, junction, peak, severity, road, choke) and its band."""
    return Pipeline(spark, data_dir).cii()


def epi_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforcement Priority Index per hotspot from the CII and the profile forecast, ranked, with an action."""
    return Pipeline(spark, data_dir).epi_stage()


def epi_rankings_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforcement Priority Index ranked with the learned forecast's share instead of the profile forecast."""
    p = Pipeline(spark, data_dir)
    return p.stage("epi_rankings_model", lambda: p.epi(p.predictions()))


def roi_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotspot: expected congestion relief (diminishing returns, at most 45%) and officers required."""
    p = Pipeline(spark, data_dir)
    return p.stage("roi_simulation", lambda: scoring.relief_estimate(p.cii()))


def before_after_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak-hour speeds now and after enforcement for the ten hotspots with the highest CII."""
    p = Pipeline(spark, data_dir)
    return p.stage("before_after_simulation", lambda: scoring.speed_estimate(p.cii(), p.enriched(), p.clean()))


def sensitivity_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the top ten by EPI stay in the top ten when each weight is moved up or down."""
    p = Pipeline(spark, data_dir)
    return p.stage("sensitivity_analysis", lambda: scoring.weight_sensitivity(p.epi_stage()))


def enforcement_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotspot: fixed camera, mobile patrol or monitor only, with the reason."""
    return Pipeline(spark, data_dir).modes()


def enforcement_mode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotspots per enforcement mode."""
    m = Pipeline(spark, data_dir).modes()
    return m.groupBy("enforcement_mode").agg(F.count(F.lit(1)).cast("long").alias("hotspots"))


def cii_with_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """CII per hotspot with its enforcement mode and reason (monitor only when it has none)."""
    p = Pipeline(spark, data_dir)
    j = p.cii().join(p.modes().select("cluster_id", "enforcement_mode", "reason_string"), "cluster_id", "left")
    return j.select(
        "cluster_id", "junction_name", "CII", "CII_band",
        F.coalesce("enforcement_mode", F.lit(scoring.MONITOR_ONLY)).alias("enforcement_mode"),
        F.coalesce("reason_string", F.lit("")).alias("reason_string"),
    )


# -- report and full refresh ------------------------------------------------------------
def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested record holding the eighteen capped report sections."""
    from curbside.plans.report import report_bundle

    return report_bundle(Pipeline(spark, data_dir))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stage from raw violations to the report, resuming from completed stages."""
    from curbside.plans.refresh import run_full_refresh

    return run_full_refresh(spark, data_dir)


# -- junctions and vehicles over time --------------------------------------------------------
def junction_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Junction of every located record, recovered or corrected from its position where needed."""
    return junctions.assign_junctions(Pipeline(spark, data_dir).clean())


def junction_surge_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a junction had far more violations than in its preceding four weeks."""
    return junctions.surge_days(Pipeline(spark, data_dir).clean())


def junction_hotspot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named junction hotspots month by month: new, kept or gone, with their ranks."""
    return junctions.hotspot_history(Pipeline(spark, data_dir).clean())


def patrol_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest two-hour window of each weekday at the ten busiest junctions, in local time."""
    return junctions.patrol_timetable(Pipeline(spark, data_dir).clean())


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles with more than one approved violation: how often, how long and where."""
    return offenders.repeat_offenders(Pipeline(spark, data_dir).clean())


def station_action_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: share of violations acted on within one, three and seven days and the median wait, open cases included."""
    return stations.action_times(Pipeline(spark, data_dir).clean())


def officer_patrols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Officers' patrols, rebuilt from the times of their records: when, how long and how widely they patrol."""
    return patrols.officer_patrols(Pipeline(spark, data_dir).clean())


def significant_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map cells in whose surroundings violations concentrate more than chance explains."""
    return profiles.significant_cells(Pipeline(spark, data_dir).clean())


def officer_deployment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which hotspots each station should cover with the officers it has, for the largest congestion relief."""
    p = Pipeline(spark, data_dir)
    relief = p.stage("roi_simulation", lambda: scoring.relief_estimate(p.cii()))
    return patrols.deployment_plan(p.hotspots(), relief, p.station_priority())
