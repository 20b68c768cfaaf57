"""The hourly violation forecaster: boosted regression trees on the features of the busiest junctions.

How many trees the model keeps is decided on a seeded validation slice of the
training rows, so its size adapts to the data instead of always paying for the cap.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators import boosting
from curbside.operators.features import FEATURES, SEED
from curbside.sources.stages import write_stage

# Boosting settings: trees, depth, step, row sample, feature sample, seed.
MODEL_PARAMS = {
    "trees": 800,
    "max_depth": 7,
    "step": 0.03,
    "row_sample": 0.8,
    "feature_sample": 0.7,
    "seed": SEED,
}
MIN_ROWS_PER_LEAF = 20
VALIDATION_SHARE = 0.1

METRIC_COLUMNS = [
    "train_rows", "test_rows", "train_mae", "train_r2", "test_mae", "test_rmse", "test_r2", "test_mape", "accuracy",
]
BASELINE_METHODS = ("Naive (junction avg)", "Moving Avg (7d)", "Model")


def _validation_flag(seed: int) -> F.Column:
    h = F.xxhash64(F.col("junction_name"), F.col("date"), F.col("hour"), F.lit(seed + 1))
    return F.pmod(h, F.lit(1_000_000)) < F.lit(int(VALIDATION_SHARE * 1_000_000))


def _settings(p: dict) -> boosting.Settings:
    return boosting.Settings(**{name: type(MODEL_PARAMS[name])(value) for name, value in p.items()}, rows_per_leaf=MIN_ROWS_PER_LEAF)


class Forecaster:
    """A fitted ensemble; its trees are stored as a small table."""

    def __init__(self, nodes: pd.DataFrame):
        self.nodes = nodes
        self.ensemble = boosting.Ensemble(nodes)

    def save(self, spark: SparkSession, path: str) -> None:
        write_stage(spark.createDataFrame(self.nodes, boosting.NODES).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forecaster:
        return cls(spark.read.schema(boosting.NODES).parquet(path).toPandas())  # at most ``trees`` small trees


def fit_forecasters(train: DataFrame, group: str, params: dict | None = None) -> DataFrame:
    """One forecaster for each value of ``group``, as a table of tree nodes."""
    p = {**MODEL_PARAMS, **(params or {})}
    key = ["junction_name", "date", "hour"]
    return boosting.fit_groups(train, group, FEATURES, "violations", "junction_avg", _validation_flag(int(p["seed"])), key, _settings(p))


def fit_forecaster(train: DataFrame, params: dict | None = None) -> Forecaster:
    """Fit boosted trees on the training rows (label ``violations``).

    The table has at most 24 rows a day for each forecast junction, so one task
    holds it.  Trees are added until PATIENCE of them bring no gain on a seeded tenth of the
    rows, and those after the best are left out.
    """
    return Forecaster(fit_forecasters(train.withColumn("__all", F.lit(0)), "__all", params).drop("__all").toPandas())


def score(model: Forecaster, rows: DataFrame) -> DataFrame:
    """``rows`` with unrounded predictions as ``predicted``."""
    ensemble = model.ensemble

    @F.pandas_udf("double")
    def predict(*columns: pd.Series) -> pd.Series:
        return pd.Series(ensemble.predict(np.stack([c.to_numpy(float) for c in columns], 1)))

    return rows.withColumn("predicted", predict(*[F.col(f).cast("double") for f in FEATURES]))


def regression_metrics(scored: DataFrame) -> DataFrame:
    """One row of train and test errors; ``scored`` has is_test, violations and predicted."""
    y = F.col("violations").cast("double")
    e = F.col("predicted") - y
    g = scored.groupBy("is_test").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.sum(e * e).alias("sse"),
        F.avg(y).alias("ybar"),
        F.sum(y * y).alias("syy"),
        F.avg(F.when(y > 0, F.abs(e) / y)).alias("mape"),
    )
    r2 = F.when(
        (F.col("syy") - F.col("n") * F.col("ybar") * F.col("ybar")) > 0,
        F.lit(1.0) - F.col("sse") / (F.col("syy") - F.col("n") * F.col("ybar") * F.col("ybar")),
    )
    g = g.select("*", r2.alias("r2"))
    tr = g.filter(~F.col("is_test")).select(
        F.col("n").alias("train_rows"), F.col("mae").alias("train_mae"), F.col("r2").alias("train_r2")
    )
    te = g.filter(F.col("is_test")).select(
        F.col("n").alias("test_rows"), F.col("mae").alias("test_mae"), F.col("rmse").alias("test_rmse"),
        F.col("r2").alias("test_r2"), (F.coalesce(F.col("mape"), F.lit(0.0)) * 100).alias("test_mape"),
    )
    # Outer join on a constant key keeps one row even when a split is empty.
    k = "__k"
    j = tr.withColumn(k, F.lit(1)).join(te.withColumn(k, F.lit(1)), k, "full_outer").drop(k)
    base = scored.sparkSession.range(1).select(F.lit(1).alias(k))
    j = base.join(j.withColumn(k, F.lit(1)), k, "left").drop(k)
    return j.select(
        F.coalesce("train_rows", F.lit(0)).cast("long").alias("train_rows"),
        F.coalesce("test_rows", F.lit(0)).cast("long").alias("test_rows"),
        "train_mae", "train_r2", "test_mae", "test_rmse", "test_r2",
        F.coalesce("test_mape", F.lit(0.0)).alias("test_mape"),
        F.greatest(F.lit(0.0), F.lit(100.0) - F.coalesce("test_mape", F.lit(0.0))).alias("accuracy"),
    )


def baseline_comparison(scored: DataFrame) -> DataFrame:
    """Test MAE of the junction mean, the 7-day moving average and the model, plus the improvement."""
    t = scored.filter(F.col("is_test"))
    y = F.col("violations").cast("double")
    m = t.agg(
        F.avg(F.abs(F.col("junction_avg") - y)).alias("a"),
        F.avg(F.abs(F.col("rolling_7d_avg") - y)).alias("b"),
        F.avg(F.abs(F.col("predicted") - y)).alias("c"),
    )
    best = F.least("a", "b")
    imp = F.when(best > 0, F.greatest(F.lit(0.0), F.lit(100.0) * (best - F.col("c")) / best)).otherwise(F.lit(0.0))
    m = m.withColumn("improvement_pct", imp)
    stack = ", ".join(f"'{name}', {c}" for name, c in zip(BASELINE_METHODS, ("a", "b", "c")))
    return m.selectExpr(f"stack(3, {stack}) as (Method, MAE)", "improvement_pct")


def feature_importance(model: Forecaster, spark: SparkSession) -> DataFrame:
    """Share of each feature in the squared error that the trees' splits remove (non-negative, summing to 1), descending."""
    splits = model.nodes[(model.nodes["tree"] >= 0) & (model.nodes["feature"] >= 0)]
    gains = np.bincount(splits["feature"], splits["gain"], len(FEATURES))
    total = gains.sum()
    rows = [(f, float(g / total) if total > 0 else 1.0 / len(FEATURES)) for f, g in zip(FEATURES, gains)]
    return spark.createDataFrame(rows, "feature string, importance double").orderBy(F.desc("importance"), "feature")


def predict_counts(model: Forecaster, grid: DataFrame) -> DataFrame:
    """Forecast grid with ``predicted_violations``: prediction floored at 0, rounded half-even."""
    out = score(model, grid)
    return out.withColumn("predicted_violations", F.rint(F.greatest(F.col("predicted"), F.lit(0.0))).cast("int")).drop(
        "predicted"
    )
