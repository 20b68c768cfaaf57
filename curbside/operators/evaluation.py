"""Honest forecaster evaluation: training on earlier dates alone, tested on later ones."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.frames import with_scalars
from curbside.operators import boosting
from curbside.operators import features as feat
from curbside.operators import forecast as fc


def date_cutoff(hourly: DataFrame, train_share: float = 0.8) -> DataFrame:
    """One row: the date holding row position floor(share * n) of the rows in date order.

    Computed from per-date counts with a running sum over one row per date.
    """
    per_date = hourly.groupBy("date").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_date.withColumn("_cum", F.sum("_n").over(w))
    total = hourly.agg(F.count(F.lit(1)).alias("_total"))
    c = with_scalars(cum, total).filter(F.col("_cum") > F.floor(F.col("_total") * train_share))
    return c.agg(F.min("date").alias("cutoff"))


def time_split_evaluation(hourly: DataFrame, train_share: float = 0.8, params: dict | None = None) -> DataFrame:
    """Train on dates before the cutoff, test on the rest; encodings come from training rows only."""
    cutoff = date_cutoff(hourly, train_share)
    h = with_scalars(hourly, cutoff).withColumn("is_test", F.col("date") >= F.col("cutoff"))
    train_rows = h.filter(~F.col("is_test")).drop("is_test", "cutoff")
    stats = feat.junction_stats(train_rows)
    hstats = feat.junction_hour_stats(train_rows)
    dstats = feat.junction_weekday_stats(train_rows)
    enc = (
        h.select("junction_name", "date", "hour", "day_num")
        .join(stats, "junction_name", "left")
        .join(hstats, ["junction_name", "hour"], "left")
        .join(dstats, ["junction_name", "day_num"], "left")
        .withColumn("junction_avg", F.coalesce("junction_avg", F.lit(0.0)))
        .withColumn("junction_std", F.coalesce("junction_std", F.lit(0.0)))
        .withColumn("junction_median", F.coalesce("junction_median", F.lit(0.0)))
        .withColumn("junction_max", F.coalesce("junction_max", F.lit(0)).cast("long"))
        .withColumn("jh_avg", F.coalesce("jh_avg", "junction_avg"))
        .withColumn("jh_std", F.coalesce("jh_std", F.lit(0.0)))
        .withColumn("jd_avg", F.coalesce("jd_avg", "junction_avg"))
        .select("junction_name", "date", "hour", "junction_avg", "junction_std", "junction_median",
                "junction_max", "jh_avg", "jh_std", "jd_avg")
    )
    rows = feat.forecast_features(hourly, encodings=enc).join(
        h.select("junction_name", "date", "hour", "is_test"), ["junction_name", "date", "hour"]
    )
    model = fc.fit_forecaster(rows.filter(~F.col("is_test")), params)
    scored = fc.score(model, rows)
    m = fc.regression_metrics(scored)
    test = scored.filter(F.col("is_test"))
    naive = test.agg(F.avg(F.abs(F.col("junction_avg") - F.col("violations"))).alias("naive_mae"))
    out = with_scalars(with_scalars(m, naive), cutoff)
    return out.select("cutoff", "train_rows", "test_rows", "test_mae", "test_rmse", "test_r2", "naive_mae")


def weekly_backtest(hourly: DataFrame, params: dict | None = None) -> DataFrame:
    """Error over each Monday-to-Sunday week of a model fitted on all earlier rows, beside both baselines.

    Every row is a training row of each later week.  A junction counts as a new one for each
    origin, so the usual statistics and lags, computed by junction, see training
    rows alone, and the models of all origins are fitted in parallel.  The earliest week has no
    model; a junction without training rows has 0 for every statistic.
    """
    monday = F.date_sub("date", F.weekday("date"))
    hourly = hourly.withColumn("week_start", monday).checkpoint()
    weeks = hourly.select(F.col("week_start").alias("origin")).distinct()
    weeks = with_scalars(weeks, hourly.agg(F.min("week_start").alias("first"))).where("origin > first").drop("first")
    name = F.concat(F.date_format("origin", "yyyy-MM-dd"), F.lit("/"), F.col("junction_name"))
    # One row for each week and junction-hour before it: weeks are few, as each spans seven days.
    train = hourly.join(F.broadcast(weeks), F.col("week_start") < F.col("origin")).withColumn("junction_name", name).checkpoint()
    by_name = Window.partitionBy("origin").orderBy("junction_name")
    labels = train.select("origin", "junction_name").distinct().select("junction_name", (F.row_number().over(by_name) - 1).cast("int").alias("junction_id"))
    labels = labels.checkpoint()
    origin = F.left("junction_name", F.lit(10)).cast("date").alias("origin")
    features = feat.forecast_features(train.drop("origin", "week_start"), labels=labels).select("*", origin)
    nodes = fc.fit_forecasters(features, "origin", params)

    stats, lags = feat.junction_stats(train), feat.daily_lags(train)
    test = hourly.join(F.broadcast(weeks), F.col("week_start") == F.col("origin")).withColumn("junction_name", name)
    test = (
        test.join(labels, "junction_name", "left").join(stats, "junction_name", "left")
        .join(feat.junction_hour_stats(train), ["junction_name", "hour"], "left")
        .join(feat.junction_weekday_stats(train), ["junction_name", "day_num"], "left")
        .join(feat.latest_lag_state(train, lags, stats).drop("last_date", "last_hour"), "junction_name", "left")
        .withColumn("jh_avg", F.coalesce("jh_avg", "junction_avg")).withColumn("jd_avg", F.coalesce("jd_avg", "junction_avg"))
    )
    test = feat.calendar_features(test.fillna(0)).select("origin", "violations", *feat.FEATURES)

    def errors(key: tuple, rows: pd.DataFrame, trees: pd.DataFrame) -> pd.DataFrame:
        actual = rows["violations"].to_numpy(float)
        predicted = boosting.Ensemble(trees).predict(rows[feat.FEATURES].to_numpy(float))
        found = [predicted, rows["junction_avg"], rows["rolling_7d_avg"]]
        return pd.DataFrame([[key[0], len(rows), *(float(np.abs(f - actual).mean()) for f in found)]])

    schema = "origin date, test_rows long, model_mae double, naive_mae double, moving_avg_mae double"
    tested = test.groupBy("origin").cogroup(nodes.groupBy("origin")).applyInPandas(errors, schema)
    counts = train.groupBy("origin").agg(F.count("*").alias("train_rows"))
    return tested.join(counts, "origin").select("origin", "train_rows", "test_rows", "model_mae", "naive_mae", "moving_avg_mae")
