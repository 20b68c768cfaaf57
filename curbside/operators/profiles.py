"""Time and place profiles of the clean violations: counts, shares and trends.

Every operator here aggregates first; windows and rankings only ever run on
the aggregated tables (one row per junction, station, date or cell).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.frames import with_scalars

from curbside.functions.expressions import normalise_label, severity_weight

HEAT_CELL_DEG = 0.005


def top_keys(df: DataFrame, key: str, n: int, exclude: Sequence[str] = ()) -> DataFrame:
    """The ``n`` most frequent non-null values of ``key`` (ties by value), one row each.

    Values in ``exclude``, such as ``["No Junction"]``, do not compete.
    The candidates are an aggregate with one row per key, and the ``limit``
    keeps at most ``n`` rows, so the result is safe to broadcast.
    """
    counts = df.filter(F.col(key).isNotNull() & ~F.col(key).isin(list(exclude))).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.desc("_n"), F.asc(key)).limit(n).select(key)


def keep_top_keys(df: DataFrame, key: str, n: int, exclude: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``key`` is one of the ``n`` most frequent values outside ``exclude`` (bounded broadcast semi-join)."""
    return df.join(F.broadcast(top_keys(df, key, n, exclude)), key, "left_semi")


def junction_hourly(clean: DataFrame, top: int = 10) -> DataFrame:
    busy = keep_top_keys(clean, "junction_name", top).filter(F.col("hour").isNotNull())
    return busy.groupBy("junction_name", "hour").agg(F.count(F.lit(1)).cast("long").alias("violations"))


def hourly_counts(clean: DataFrame, top: int = 20) -> DataFrame:
    """The forecast target: rows per junction, date and hour for the busiest junctions."""
    busy = keep_top_keys(clean, "junction_name", top).filter(F.col("date").isNotNull())
    agg = busy.groupBy("junction_name", "date", "hour").agg(F.count(F.lit(1)).cast("long").alias("violations"))
    return agg.select(
        "junction_name", "date", "hour",
        F.weekday("date").cast("int").alias("day_num"),
        F.month("date").cast("int").alias("month"),
        "violations",
    )


def daily_trend(clean: DataFrame) -> DataFrame:
    return (
        clean.filter(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count(F.lit(1)).cast("long").alias("violations"))
    )


def unactioned_backlog_daily(clean: DataFrame) -> DataFrame:
    """Daily created and unactioned counts with the running unactioned backlog.

    The running sum is a window over one row per date, so its single
    partition holds days, not violations.
    """
    d = clean.filter(F.col("date").isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).cast("long").alias("created"),
        F.count_if(F.col("unactioned_violation")).cast("long").alias("unactioned"),
    )
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return d.withColumn("backlog", F.sum("unactioned").over(w).cast("long"))


def vehicle_type_counts(clean: DataFrame, top: int = 10) -> DataFrame:
    c = clean.filter(F.col("vehicle_type").isNotNull()).groupBy("vehicle_type").agg(
        F.count(F.lit(1)).cast("long").alias("violations")
    )
    return c.orderBy(F.desc("violations"), F.asc("vehicle_type")).limit(top)


def violation_label_counts(clean: DataFrame) -> DataFrame:
    """Occurrences of each normalised label, the rows containing it, and its weight.

    Each row explodes its distinct labels once, carrying the label's
    multiplicity in the row, so one aggregate gives both counts.
    """
    norm = F.transform("violation_list", normalise_label)
    e = clean.select(norm.alias("_l")).select("_l", F.explode(F.array_distinct("_l")).alias("label"))
    e = e.select("label", F.size(F.filter("_l", lambda x: x == F.col("label"))).alias("_k"))
    out = e.groupBy("label").agg(
        F.sum("_k").cast("long").alias("occurrences"), F.count(F.lit(1)).cast("long").alias("rows")
    )
    return out.withColumn("weight", severity_weight(F.col("label")))


def heat_grid(clean: DataFrame, cell: float = HEAT_CELL_DEG) -> DataFrame:
    located = clean.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return located.groupBy(
        F.floor(F.col("latitude") / F.lit(cell)).cast("long").alias("cell_lat"),
        F.floor(F.col("longitude") / F.lit(cell)).cast("long").alias("cell_lon"),
    ).agg(F.count(F.lit(1)).cast("long").alias("violations"))


def significant_cells(clean: DataFrame, least_z: float = 1.96) -> DataFrame:
    """Map cells whose surroundings hold more violations than chance explains (Getis-Ord Gi*).

    Each occupied cell sends its count to itself and its eight neighbours, so
    blocks are summed by one shuffle of the counted cells.  The score is null
    where all cells are alike or a block holds every cell.
    """
    cells = heat_grid(clean.where("latitude <> 0 OR longitude <> 0"))
    n, x = F.count(F.lit(1)), F.col("violations").cast("double")
    overall = cells.agg(
        n.alias("_n"), F.avg(x).alias("_mean"), F.stddev_pop(x).alias("_std"), (F.min(x) == F.max(x)).alias("_alike")
    )
    near = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)))
    own = (F.col("to.i") == 0) & (F.col("to.j") == 0)
    blocks = cells.withColumn("to", F.explode(near)).groupBy(
        (F.col("cell_lat") + F.col("to.i")).alias("cell_lat"), (F.col("cell_lon") + F.col("to.j")).alias("cell_lon")
    ).agg(F.max(F.when(own, F.col("violations"))).alias("violations"), F.sum("violations").alias("block_violations"), n.alias("_w"))
    spread = F.col("_std") * F.sqrt((F.col("_n") * F.col("_w") - F.col("_w") * F.col("_w")) / (F.col("_n") - 1))
    z = F.when(~F.col("_alike") & (F.col("_w") < F.col("_n")), (F.col("block_violations") - F.col("_mean") * F.col("_w")) / spread)
    return with_scalars(blocks.where("violations IS NOT NULL"), overall).select(
        "cell_lat", "cell_lon", "violations", "block_violations", F.round(z, 4).alias("z_score"),
    ).withColumn("hot", F.coalesce(F.col("z_score") >= least_z, F.lit(False)))


def junction_weekday_hour_matrix(clean: DataFrame) -> DataFrame:
    s = clean.filter(F.col("junction_name").isNotNull() & F.col("created_datetime").isNotNull())
    cells = s.groupBy("junction_name", "day_num", "hour").agg(F.count(F.lit(1)).cast("long").alias("violations"))
    totals = cells.groupBy("junction_name").agg(F.sum("violations").alias("_t"))
    return cells.join(totals, "junction_name").select(
        "junction_name", "day_num", "hour", "violations", (F.col("violations") / F.col("_t")).alias("share")
    )


def junction_chronicity(clean: DataFrame) -> DataFrame:
    """Share of all observed days on which a junction is active, and its hour spread."""
    dated = clean.filter(F.col("date").isNotNull())
    total_days = dated.agg(F.countDistinct("date").alias("_days"))
    per = dated.filter(F.col("junction_name").isNotNull()).groupBy("junction_name").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.countDistinct("date").cast("long").alias("active_days"),
        F.stddev_samp("hour").alias("hour_std"),
    )
    return with_scalars(per, total_days).select(
        "junction_name", "rows", "active_days", (F.col("active_days") / F.col("_days")).alias("chronicity"), "hour_std"
    )


def approx_junction_active_days(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Active days per junction from HyperLogLog++ sketches, and the resulting chronicity."""
    dated = clean.filter(F.col("date").isNotNull())
    total_days = dated.agg(F.countDistinct("date").alias("_days"))
    per = dated.filter(F.col("junction_name").isNotNull()).groupBy("junction_name").agg(
        F.approx_count_distinct("date", rsd).cast("long").alias("active_days_approx")
    )
    return with_scalars(per, total_days).select(
        "junction_name", "active_days_approx",
        F.least(F.lit(1.0), F.col("active_days_approx") / F.col("_days")).alias("chronicity_approx"),
    )


def approx_top_junctions(clean: DataFrame, k: int = 20) -> DataFrame:
    """Heaviest junctions with their counts in one aggregation pass.

    Counting is a map-side combined aggregate whose shuffle carries one row
    per junction and task, which already meets the error bound exactly.
    """
    c = clean.filter(F.col("junction_name").isNotNull()).groupBy("junction_name").agg(
        F.count(F.lit(1)).cast("long").alias("violations_approx")
    )
    return c.orderBy(F.desc("violations_approx"), F.asc("junction_name")).limit(k)


def alert_thresholds(clean: DataFrame) -> DataFrame:
    """Median (linear interpolation) of each junction's counts by observed hour of day."""
    s = clean.filter(F.col("junction_name").isNotNull() & F.col("hour").isNotNull())
    per_hour = s.groupBy("junction_name", "hour").agg(F.count(F.lit(1)).alias("_n"))
    return per_hour.groupBy("junction_name").agg(F.percentile("_n", 0.5).alias("alert_threshold"))


def dataset_summary(clean: DataFrame, hotspots: DataFrame) -> DataFrame:
    """Exactly one row, also for empty input."""
    s = clean.agg(
        F.count(F.lit(1)).cast("long").alias("total_violations"),
        F.min("date").alias("date_min"),
        F.max("date").alias("date_max"),
        F.countDistinct("police_station").cast("long").alias("stations"),
        F.countDistinct("junction_name").cast("long").alias("junctions"),
    )
    h = hotspots.agg(F.count(F.lit(1)).cast("long").alias("total_hotspots"))
    return with_scalars(s, h).select("total_violations", "date_min", "date_max", "total_hotspots", "stations", "junctions")

