"""Cleaning: typed, approved, feature-enriched violation rows.

One narrow pass (no shuffle): parse times, derive the lag and calendar
fields, parse the violation list, score severity and keep approved rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.functions.expressions import (
    parse_utc_timestamp,
    parse_violation_list,
    severity_score,
    wall_clock,
)

CLEAN_COLUMNS = [
    "id", "latitude", "longitude", "location", "vehicle_number", "vehicle_type",
    "violation_type", "created_datetime", "validation_status", "junction_name",
    "police_station", "created_by_id", "closed_date", "center_count",
    "action_taken_timestamp", "enforcement_lag_hours", "unactioned_violation",
    "hour", "day_of_week", "day_num", "week", "month", "date",
    "violation_list", "primary_violation", "violation_count_multi",
    "violation_severity_score",
]

NO_JUNCTION = "No Junction"


def derive_clean_columns(raw: DataFrame, closed_col: str = "closed_date", tz: str = "UTC") -> DataFrame:
    """Add every derived column of the clean table to raw rows (no filtering).

    ``closed_col`` names the action-time column; if the export lacks it, every
    action time is null and every row counts as unactioned.  Hour, date and the
    other calendar columns are those of the zone ``tz``.
    """
    created = parse_utc_timestamp(F.col("created_datetime"))
    closed = parse_utc_timestamp(F.col(closed_col)) if closed_col in raw.columns else F.lit(None).cast("timestamp")
    df = raw.withColumn("__created_ts", created).withColumn("action_taken_timestamp", closed)
    lag = (F.unix_micros("action_taken_timestamp") - F.unix_micros("__created_ts")) / F.lit(3.6e9)
    vlist = parse_violation_list(F.col("violation_type"))
    ts = F.col("__created_ts")
    clock = wall_clock(ts, tz)
    d = clock.cast("date")
    return (
        df.withColumn("enforcement_lag_hours", lag.cast("double"))
        .withColumn("unactioned_violation", F.col("action_taken_timestamp").isNull())
        .withColumn("hour", F.hour(clock).cast("int"))
        .withColumn("day_of_week", F.date_format(d, "EEEE"))
        .withColumn("day_num", F.weekday(d).cast("int"))
        .withColumn("week", F.coalesce(F.weekofyear(d), F.lit(0)).cast("int"))
        .withColumn("month", F.month(d).cast("int"))
        .withColumn("date", d)
        .withColumn("violation_list", vlist)
        .withColumn("primary_violation", F.coalesce(F.get(F.col("violation_list"), 0), F.lit("UNKNOWN")))
        .withColumn("violation_count_multi", F.size("violation_list").cast("int"))
        .withColumn("violation_severity_score", severity_score(F.col("violation_list")))
        .withColumn("created_datetime", ts)
        .drop("__created_ts")
    )


def clean_violations(raw: DataFrame, closed_col: str = "closed_date", tz: str = "UTC") -> DataFrame:
    """Approved rows (status exactly 'approved') with all derived columns.

    Repeated rows stay; description and closed_datetime are dropped.
    """
    approved = raw.filter(F.col("validation_status") == "approved")
    return derive_clean_columns(approved, closed_col, tz).select(*CLEAN_COLUMNS)


def located(clean: DataFrame) -> DataFrame:
    """Rows with both coordinates."""
    return clean.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def named_located(clean: DataFrame) -> DataFrame:
    """Located rows at a named junction (not null, not exactly 'No Junction')."""
    return located(clean).filter(F.col("junction_name").isNotNull() & (F.col("junction_name") != NO_JUNCTION))


def midblock_located(clean: DataFrame) -> DataFrame:
    """Located rows tagged exactly 'No Junction': the density-clustering points."""
    return located(clean).filter(F.col("junction_name") == NO_JUNCTION)
