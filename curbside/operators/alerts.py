"""Predictive alerts: forecast hours above a junction's typical hourly load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.expressions import officers_for
from curbside.functions.frames import with_scalars

ALERT_COLUMNS = [
    "junction_name", "date", "day_name", "hour", "predicted_violations", "recommended_officers", "severity",
]


def severity(pred: F.Column) -> F.Column:
    """(0, 50] Watch, (50, 100] Warning, (100, 10000] Critical, otherwise null."""
    return (
        F.when((pred > 0) & (pred <= 50), "Watch")
        .when((pred > 50) & (pred <= 100), "Warning")
        .when((pred > 100) & (pred <= 10000), "Critical")
    )


ALERT_SCHEMA = (
    "junction_name string, date date, day_name string, hour int, predicted_violations int, recommended_officers int, severity string"
)


def predictive_alerts(forecast: DataFrame | None, thresholds: DataFrame, fallback: int = 10) -> DataFrame:
    """Forecast rows strictly above their junction's threshold (0 if it has none); none without a forecast.

    If no row passes, the ``fallback`` highest forecasts are raised instead.
    The fallback is a second union branch gated by a one-row count, so the
    choice happens inside the plan without collecting anything.
    """
    if forecast is None:
        return thresholds.sparkSession.createDataFrame([], ALERT_SCHEMA)
    f = forecast.join(thresholds, "junction_name", "left").withColumn(
        "alert_threshold", F.coalesce("alert_threshold", F.lit(0.0))
    )
    passed = f.filter(F.col("predicted_violations") > F.col("alert_threshold"))
    n_passed = passed.agg(F.count(F.lit(1)).alias("_passed"))
    top = f.orderBy(F.desc("predicted_violations"), "junction_name", "date", "hour").limit(fallback)
    backup = with_scalars(top, n_passed).filter(F.col("_passed") == 0).drop("_passed")
    chosen = passed.unionByName(backup)
    p = F.col("predicted_violations")
    return chosen.select(
        "junction_name", "date", "day_name", "hour", "predicted_violations",
        officers_for(p, 20, None, 6).alias("recommended_officers"), severity(p).alias("severity"),
    )
