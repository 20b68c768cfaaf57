"""Police-station caseload, priority ranking and officer workload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.frames import with_scalars

from curbside.functions.expressions import officers_for, round_half_even, round_ratio, safe_ratio
from curbside.operators.clean import NO_JUNCTION
from curbside.sources.stages import ensure_checkpoint_dir

NIGHT_HOURS = (22, 23, 0, 1, 2, 3, 4, 5)

# Station priority weights: caseload, load per officer, junction spread, weekend share.
PRIORITY_WEIGHTS = (40.0, 30.0, 20.0, 10.0)

PRIORITY_COLUMNS = [
    "police_station", "total_violations", "unactioned_count", "avg_lag_hours", "unique_officers",
    "unique_junctions", "peak_hour", "peak_day", "unactioned_pct", "violations_per_officer",
    "weekend_ratio", "night_ratio", "priority_score", "priority_rank", "recommended_officers",
]


def station_stats(clean: DataFrame) -> DataFrame:
    """Per station caseload profile in one aggregate (rounded as published)."""
    s = clean.filter(F.col("police_station").isNotNull())
    agg = s.groupBy("police_station").agg(
        F.count(F.lit(1)).alias("total_violations"),
        F.count_if(F.col("unactioned_violation")).alias("unactioned_count"),
        F.avg("enforcement_lag_hours").alias("_lag"),
        F.countDistinct("created_by_id").alias("unique_officers"),
        F.countDistinct("junction_name").alias("unique_junctions"),
        F.mode("hour", True).alias("peak_hour"),
        F.mode("day_of_week", True).alias("peak_day"),
        F.count_if(F.col("day_num").isin(5, 6)).alias("_wk"),
        F.count_if(F.col("hour").isin(*NIGHT_HOURS)).alias("_nt"),
    )
    total = F.col("total_violations")
    return agg.select(
        "police_station",
        F.col("total_violations").cast("long"),
        F.col("unactioned_count").cast("long"),
        round_half_even(F.col("_lag"), 1).alias("avg_lag_hours"),
        F.col("unique_officers").cast("long"),
        F.col("unique_junctions").cast("long"),
        F.col("peak_hour").cast("int"),
        "peak_day",
        round_ratio(F.lit(100) * F.col("unactioned_count"), total, 1).alias("unactioned_pct"),
        round_ratio(total, F.col("unique_officers"), 1).alias("violations_per_officer"),
        round_ratio(F.col("_wk"), total, 3).alias("weekend_ratio"),
        round_ratio(F.col("_nt"), total, 3).alias("night_ratio"),
    )


def station_priority(stats: DataFrame) -> DataFrame:
    """Weighted priority score over the rounded statistics, ranked, with staffing.

    The maxima are one broadcast row; the ranking window runs over one row
    per station.
    """
    mx = stats.agg(
        F.max("total_violations").alias("_mt"),
        F.max("violations_per_officer").alias("_mp"),
        F.max("unique_junctions").alias("_mj"),
    )
    a, b, c, d = PRIORITY_WEIGHTS
    score = (
        F.lit(a) * safe_ratio(F.col("total_violations"), F.col("_mt"))
        + F.lit(b) * safe_ratio(F.col("violations_per_officer"), F.col("_mp"))
        + F.lit(c) * safe_ratio(F.col("unique_junctions"), F.col("_mj"))
        + F.lit(d) * F.coalesce(F.col("weekend_ratio"), F.lit(0.0))
    )
    out = with_scalars(stats, mx).withColumn("priority_score", round_half_even(score, 1))
    w = Window.orderBy(F.desc("priority_score"), F.asc("police_station"))
    out = out.withColumn("priority_rank", F.row_number().over(w).cast("int"))
    out = out.withColumn(
        "recommended_officers",
        F.when(F.col("violations_per_officer").isNotNull(), officers_for(F.col("violations_per_officer"), 50, None, 10)),
    )
    return out.select(*PRIORITY_COLUMNS)


def station_hour_profile(clean: DataFrame) -> DataFrame:
    s = clean.filter(F.col("police_station").isNotNull() & F.col("hour").isNotNull())
    agg = s.groupBy("police_station", "hour").agg(
        F.count(F.lit(1)).alias("violations"), F.count_if(F.col("unactioned_violation")).alias("unactioned")
    )
    return agg.select(
        "police_station", "hour", F.col("violations").cast("long"), F.col("unactioned").cast("long"),
        round_ratio(F.lit(100) * F.col("unactioned"), F.col("violations"), 1).alias("unactioned_pct"),
    )


def station_lag_percentiles(clean: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of lag per station (linear interpolation).

    Equal lags are counted first; running totals of the sorted counts then show
    which lag stands at a rank.  The sort can spill, so a busy station needs no
    table of its values in memory.
    """
    s = clean.filter(F.col("police_station").isNotNull() & F.col("enforcement_lag_hours").isNotNull())
    station, lag = Window.partitionBy("police_station"), F.col("enforcement_lag_hours")
    ranked = (
        s.groupBy("police_station", "enforcement_lag_hours").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("_end", F.sum("n").over(station.orderBy("enforcement_lag_hours")))
        .withColumn("_total", F.sum("n").over(station))
    )

    def percentile(q: float) -> Column:
        place = F.lit(q) * (F.col("_total") - 1)
        at = lambda rank: F.max(F.when((rank >= F.col("_end") - F.col("n")) & (rank < F.col("_end")), lag))
        low, high = at(F.floor(place)), at(F.ceil(place))
        return low + (high - low) * F.max(place - F.floor(place))

    return ranked.groupBy("police_station").agg(
        F.sum("n").cast("long").alias("actioned"),
        percentile(0.5).alias("lag_p50"),
        percentile(0.9).alias("lag_p90"),
        (F.sum(lag * F.col("n")) / F.sum("n")).alias("lag_mean"),
    )


def approx_lag_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of lag per station from a bounded-size sketch.

    ``percentile_approx`` keeps a compact quantile summary per group whose rank
    error is at most n / accuracy, so memory stays fixed however many rows a
    station has.
    """
    s = clean.filter(F.col("police_station").isNotNull() & F.col("enforcement_lag_hours").isNotNull())
    return s.groupBy("police_station").agg(
        F.count(F.lit(1)).cast("long").alias("actioned"),
        F.percentile_approx("enforcement_lag_hours", 0.5, accuracy).alias("lag_p50"),
        F.percentile_approx("enforcement_lag_hours", 0.9, accuracy).alias("lag_p90"),
    )


def approx_distinct_officers(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct filing officers per station from a HyperLogLog++ sketch."""
    s = clean.filter(F.col("police_station").isNotNull())
    return s.groupBy("police_station").agg(
        F.count(F.lit(1)).cast("long").alias("violations"),
        F.approx_count_distinct("created_by_id", rsd).cast("long").alias("officers_approx"),
    )


def officer_workload(clean: DataFrame) -> DataFrame:
    s = clean.filter(F.col("created_by_id").isNotNull())
    return s.groupBy("created_by_id").agg(
        F.count(F.lit(1)).cast("long").alias("violations"),
        F.count_if(F.col("unactioned_violation")).cast("long").alias("unactioned"),
        F.countDistinct("junction_name").cast("long").alias("junctions"),
        F.countDistinct("police_station").cast("long").alias("stations"),
        F.avg("enforcement_lag_hours").alias("avg_lag_hours"),
    )


def weekly_station_trend(clean: DataFrame) -> DataFrame:
    """Violations per station and ISO week with the change from the previous observed week.

    The window runs over the weekly aggregate (stations x weeks), never over
    raw rows.
    """
    s = clean.filter(F.col("police_station").isNotNull() & F.col("created_datetime").isNotNull())
    iso_week = F.weekofyear("date")
    # ISO year: the year of the Thursday of the date's week.
    iso_year = F.year(F.date_add(F.col("date"), F.lit(3) - F.weekday("date")))
    wk = s.groupBy("police_station", iso_year.cast("int").alias("iso_year"), iso_week.cast("int").alias("week")).agg(
        F.count(F.lit(1)).cast("long").alias("violations")
    )
    w = Window.partitionBy("police_station").orderBy("iso_year", "week")
    return wk.withColumn("change", (F.col("violations") - F.lag("violations").over(w)).cast("long"))


COVERAGE_COLUMNS = [
    "police_station", "owned_junctions", "violations_at_owned", "filed_by_self", "filed_by_others",
    "self_share", "filed_elsewhere", "top_other_station", "top_other_violations",
]


def station_junction_coverage(clean: DataFrame) -> DataFrame:
    """Per station: how much of the load at the junctions it owns it files itself.

    A named junction is owned by the station that files most of its
    violations (ties go to the alphabetically first station).  For each
    station: junctions owned, violations at them, the part it filed itself
    and its share (half-even, 3 decimals), violations it filed at junctions
    owned by others, and the other station that files most at its junctions.
    Reassignment planning starts from stations with a low share.

    Everything after the first aggregate runs on one row per (junction,
    station), so a very busy junction costs one partial row per task.
    """
    named = clean.filter(
        F.col("junction_name").isNotNull() & (F.col("junction_name") != NO_JUNCTION) & F.col("police_station").isNotNull()
    )
    # Every later step reads this small aggregate; checkpointing it scans the clean table once.
    ensure_checkpoint_dir(clean.sparkSession)
    js = named.groupBy("junction_name", "police_station").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    by_junction = Window.partitionBy("junction_name")
    ranked = js.withColumn(
        "_r", F.row_number().over(by_junction.orderBy(F.desc("n"), F.asc("police_station")))
    ).withColumn("_total", F.sum("n").over(by_junction))
    owners = ranked.filter(F.col("_r") == 1).select(
        "junction_name", F.col("police_station").alias("owner"), F.col("n").alias("_self"), "_total"
    )
    owned = owners.groupBy(F.col("owner").alias("police_station")).agg(
        F.count(F.lit(1)).alias("owned_junctions"),
        F.sum("_total").alias("violations_at_owned"),
        F.sum("_self").alias("filed_by_self"),
    )
    others = ranked.filter(F.col("_r") > 1).join(owners.select("junction_name", "owner"), "junction_name")
    elsewhere = others.groupBy("police_station").agg(F.sum("n").alias("filed_elsewhere"))
    rivals = others.groupBy("owner", "police_station").agg(F.sum("n").alias("_m"))
    top_rival = (
        rivals.withColumn(
            "_r", F.row_number().over(Window.partitionBy("owner").orderBy(F.desc("_m"), F.asc("police_station")))
        )
        .filter(F.col("_r") == 1)
        .select(
            F.col("owner").alias("police_station"),
            F.col("police_station").alias("top_other_station"),
            F.col("_m").alias("top_other_violations"),
        )
    )
    stations = js.select("police_station").distinct()
    out = stations.join(owned, "police_station", "left").join(elsewhere, "police_station", "left").join(
        top_rival, "police_station", "left"
    )
    at_owned = F.coalesce("violations_at_owned", F.lit(0)).cast("long")
    self_n = F.coalesce("filed_by_self", F.lit(0)).cast("long")
    return out.select(
        "police_station",
        F.coalesce("owned_junctions", F.lit(0)).cast("long").alias("owned_junctions"),
        at_owned.alias("violations_at_owned"),
        self_n.alias("filed_by_self"),
        (at_owned - self_n).alias("filed_by_others"),
        round_ratio(self_n, at_owned, 3).alias("self_share"),
        F.coalesce("filed_elsewhere", F.lit(0)).cast("long").alias("filed_elsewhere"),
        "top_other_station",
        F.col("top_other_violations").cast("long").alias("top_other_violations"),
    )


def action_times(clean: DataFrame) -> DataFrame:
    """How soon each station acts, counting violations that are still open (Kaplan-Meier estimate).

    The chance that a violation still waits after h hours is the product, over
    all waits up to h that ended in action, of the share that waited on.  Waits
    are counted by station and hour first, so a busy station spreads over many
    tasks; only the hourly sums of a station are put in order together.
    """
    rows = clean.where("police_station IS NOT NULL AND created_datetime IS NOT NULL")
    end = rows.agg(F.greatest(F.max("created_datetime"), F.max("action_taken_timestamp")).alias("_end"))
    acted = F.col("action_taken_timestamp").isNotNull()
    micros = F.unix_micros(F.coalesce("action_taken_timestamp", "_end")) - F.unix_micros("created_datetime")
    waits = (
        with_scalars(rows.select("police_station", "created_datetime", "action_taken_timestamp"), end)
        .groupBy("police_station", F.greatest(micros, F.lit(0)).alias("wait"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(acted).alias("acted"))
        .withColumn("hour", F.ceil(F.col("wait") / F.lit(3.6e9)))
    )
    hour = ["police_station", "hour"]
    by_hour, by_station = Window.partitionBy(*hour), Window.partitionBy("police_station")
    longer = waits.groupBy(*hour).agg(F.sum("n").alias("_n")).select(
        *hour, F.coalesce(F.sum("_n").over(by_station.orderBy("hour").rowsBetween(1, Window.unboundedFollowing)), F.lit(0)).alias("_longer")
    )
    waiting = F.col("_longer") + F.sum("n").over(by_hour.orderBy("wait").rowsBetween(0, Window.unboundedFollowing))
    steps = waits.join(longer, hour).withColumn("_waiting", waiting).withColumn(
        "_step", F.when(F.col("acted") < F.col("_waiting"), F.log1p(-F.col("acted") / F.col("_waiting"))).otherwise(F.lit(float("-inf")))
    )
    hours = steps.groupBy(*hour).agg(
        F.sum("_step").alias("_steps"), F.sum("n").alias("_n"), F.sum("acted").alias("_acted")
    ).withColumn("_before", F.coalesce(F.sum("_steps").over(by_station.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    left = F.exp(F.col("_before") + F.sum("_step").over(by_hour.orderBy("wait").rowsBetween(Window.unboundedPreceding, 0)))
    half = (
        steps.join(hours.select(*hour, "_before"), hour).withColumn("_left", left)
        .where((F.col("acted") > 0) & (F.col("_left") <= 0.5 + 1e-9))
        .groupBy("police_station").agg((F.min("wait") / F.lit(3.6e9)).alias("median_hours"))
    )

    def within(h: int) -> Column:
        return (1 - F.exp(F.coalesce(F.sum(F.when(F.col("hour") <= h, F.col("_steps"))), F.lit(0.0)))).alias(f"within_{h}h")

    shares = hours.groupBy("police_station").agg(
        F.sum("_n").alias("violations"), (F.sum("_n") - F.sum("_acted")).alias("open"), within(24), within(72), within(168)
    )
    return shares.join(half, "police_station", "left")
