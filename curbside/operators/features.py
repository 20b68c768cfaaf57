"""Hourly forecast features for the busiest junctions.

The target table (junction x date x hour counts) is an aggregate of the facts;
every statistic and window below runs on it or on its daily totals, never on
raw rows, and windows are partitioned by junction.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.expressions import is_peak_hour, round_half_even, time_bin
from curbside.functions.frames import with_scalars

FEATURES = [
    "hour", "day_num", "month", "is_weekend", "junction_id", "is_peak_hour", "time_bin",
    "hour_sin", "hour_cos", "day_sin", "day_cos", "junction_avg", "junction_std",
    "junction_median", "junction_max", "jh_avg", "jh_std", "jd_avg", "rolling_3d_avg",
    "rolling_7d_avg", "lag_1d", "peak_weekend", "hour_junction_interaction",
]
FEATURE_COLUMNS = ["junction_name", "date", "hour", "violations", "day_num", "month"] + [
    f for f in FEATURES if f not in ("hour", "day_num", "month")
]
LAGS = ["rolling_3d_avg", "rolling_7d_avg", "lag_1d"]
SEED = 42


def label_encoding(hourly: DataFrame) -> DataFrame:
    """Zero-based junction ids in code-point order (a window over one row per junction)."""
    names = hourly.select("junction_name").distinct()
    return names.withColumn("junction_id", (F.row_number().over(Window.orderBy("junction_name")) - 1).cast("int"))


def junction_stats(hourly: DataFrame) -> DataFrame:
    return hourly.groupBy("junction_name").agg(
        F.avg("violations").alias("junction_avg"),
        F.coalesce(F.stddev_samp("violations"), F.lit(0.0)).alias("junction_std"),
        F.percentile("violations", 0.5).alias("junction_median"),
        F.max("violations").cast("long").alias("junction_max"),
    )


def junction_hour_stats(hourly: DataFrame) -> DataFrame:
    return hourly.groupBy("junction_name", "hour").agg(
        F.avg("violations").alias("jh_avg"), F.coalesce(F.stddev_samp("violations"), F.lit(0.0)).alias("jh_std")
    )


def junction_weekday_stats(hourly: DataFrame) -> DataFrame:
    return hourly.groupBy("junction_name", "day_num").agg(F.avg("violations").alias("jd_avg"))


def target_encodings(hourly: DataFrame) -> DataFrame:
    """Per-row junction, junction-hour and junction-weekday statistics of the counts."""
    return (
        hourly.select("junction_name", "date", "hour", "day_num")
        .join(junction_stats(hourly), "junction_name")
        .join(junction_hour_stats(hourly), ["junction_name", "hour"])
        .join(junction_weekday_stats(hourly), ["junction_name", "day_num"])
        .select(
            "junction_name", "date", "hour", "junction_avg", "junction_std", "junction_median", "junction_max",
            "jh_avg", "jh_std", "jd_avg",
        )
    )


def daily_lags(hourly: DataFrame) -> DataFrame:
    """Daily totals with trailing means and the previous observed day's total."""
    daily = hourly.groupBy("junction_name", "date").agg(F.sum("violations").cast("long").alias("daily_total"))
    w = Window.partitionBy("junction_name").orderBy("date")
    return daily.select(
        "junction_name", "date", "daily_total",
        F.avg("daily_total").over(w.rowsBetween(-3, -1)).alias("rolling_3d_avg"),
        F.avg("daily_total").over(w.rowsBetween(-7, -1)).alias("rolling_7d_avg"),
        F.lag("daily_total", 1).over(w).cast("double").alias("lag_1d"),
    )


def calendar_features(df: DataFrame) -> DataFrame:
    """Flags, time bin and cyclical encodings from hour and day_num (plus junction_id)."""
    two_pi = 2 * math.pi
    h = F.col("hour").cast("double")
    d = F.col("day_num").cast("double")
    return (
        df.withColumn("is_weekend", (F.col("day_num") >= 5).cast("int"))
        .withColumn("is_peak_hour", is_peak_hour(F.col("hour")).cast("int"))
        .withColumn("time_bin", time_bin(F.col("hour")))
        .withColumn("hour_sin", round_half_even(F.sin(F.lit(two_pi) * h / 24), 4))
        .withColumn("hour_cos", round_half_even(F.cos(F.lit(two_pi) * h / 24), 4))
        .withColumn("day_sin", round_half_even(F.sin(F.lit(two_pi) * d / 7), 4))
        .withColumn("day_cos", round_half_even(F.cos(F.lit(two_pi) * d / 7), 4))
        .withColumn("peak_weekend", (F.col("is_peak_hour") * F.col("is_weekend")).cast("int"))
        .withColumn("hour_junction_interaction", (F.col("hour") * F.col("junction_id")).cast("int"))
    )


def forecast_features(
    hourly: DataFrame, encodings: DataFrame | None = None, lags: DataFrame | None = None, labels: DataFrame | None = None
) -> DataFrame:
    """The 23-feature training table, one row per hourly count; null lags take junction_avg."""
    enc = encodings if encodings is not None else target_encodings(hourly)
    lg = (lags if lags is not None else daily_lags(hourly)).select("junction_name", "date", *LAGS)
    df = (
        hourly.join(label_encoding(hourly) if labels is None else labels, "junction_name")
        .join(enc, ["junction_name", "date", "hour"])
        .join(lg, ["junction_name", "date"], "left")
    )
    for c in LAGS:
        df = df.withColumn(c, F.coalesce(F.col(c), F.col("junction_avg")))
    return calendar_features(df).select(*FEATURE_COLUMNS)


def holdout_flags(df: DataFrame, test_share: float = 0.2, seed: int = SEED) -> F.Column:
    """Seeded test flag from the row key alone: stable under any partitioning or order."""
    h = F.xxhash64(F.col("junction_name"), F.col("date"), F.col("hour"), F.lit(seed))
    return F.pmod(h, F.lit(1_000_000)) < F.lit(int(round(test_share * 1_000_000)))


def latest_lag_state(hourly: DataFrame, lags: DataFrame, stats: DataFrame) -> DataFrame:
    """Per junction, the lag features of its last (date, hour) row, null lags filled with junction_avg."""
    last = hourly.groupBy("junction_name").agg(F.max(F.struct("date", "hour")).alias("_l")).select(
        "junction_name", F.col("_l.date").alias("last_date"), F.col("_l.hour").alias("last_hour")
    )
    j = last.join(
        lags.select("junction_name", F.col("date").alias("last_date"), *LAGS), ["junction_name", "last_date"], "left"
    ).join(stats.select("junction_name", "junction_avg"), "junction_name")
    return j.select(
        "junction_name", "last_date", "last_hour",
        *[F.coalesce(F.col(c), F.col("junction_avg")).alias(c) for c in LAGS],
    )


def horizon(junctions: DataFrame, as_of: DataFrame, days: int = 7) -> DataFrame:
    """Junctions x the next ``days`` dates x 24 hours, generated with explode (no join)."""
    j = junctions.select("junction_name").distinct()
    j = with_scalars(j, as_of.select("as_of"))
    return (
        j.withColumn("date", F.explode(F.sequence(F.date_add("as_of", 1), F.date_add("as_of", days))))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .withColumn("day_num", F.weekday("date").cast("int"))
        .withColumn("month", F.month("date").cast("int"))
        .withColumn("day_name", F.date_format("date", "EEEE"))
        .drop("as_of")
    )


def forecast_grid(hourly: DataFrame, as_of: DataFrame, days: int = 7) -> DataFrame:
    """The horizon with all 23 features; unseen hour or weekday take the junction mean and std 0."""
    stats = junction_stats(hourly)
    lags = daily_lags(hourly)
    g = horizon(hourly, as_of, days)
    g = (
        g.join(label_encoding(hourly), "junction_name")
        .join(stats, "junction_name")
        .join(junction_hour_stats(hourly), ["junction_name", "hour"], "left")
        .join(junction_weekday_stats(hourly), ["junction_name", "day_num"], "left")
        .join(latest_lag_state(hourly, lags, stats).drop("last_date", "last_hour"), "junction_name")
    )
    g = (
        g.withColumn("jh_avg", F.coalesce("jh_avg", "junction_avg"))
        .withColumn("jh_std", F.coalesce("jh_std", F.lit(0.0)))
        .withColumn("jd_avg", F.coalesce("jd_avg", "junction_avg"))
    )
    g = calendar_features(g)
    return g.select("junction_name", "date", "day_name", "hour", "day_num", "month", *FEATURES[3:])


def stand_in_forecast(hourly: DataFrame, as_of: DataFrame, days: int = 7) -> DataFrame:
    """Profile forecast: each hour's mean count (else the junction mean), rounded half-even."""
    stats = junction_stats(hourly).select("junction_name", "junction_avg")
    g = horizon(hourly, as_of, days).join(stats, "junction_name").join(
        junction_hour_stats(hourly).select("junction_name", "hour", "jh_avg"), ["junction_name", "hour"], "left"
    )
    pred = F.rint(F.coalesce("jh_avg", "junction_avg")).cast("int")
    return g.select("junction_name", "date", "day_name", "hour", pred.alias("predicted_violations"))
