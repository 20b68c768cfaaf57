"""Vehicles that offend again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.operators.clean import NO_JUNCTION

#: Records whose values one task tells apart at most, on average.
TASK_ROWS = 50_000
#: Tasks that may share the values of one plate.
SHARES = 16


def repeat_offenders(clean: DataFrame) -> DataFrame:
    """One row per plate with at least two different records.

    Plates are compared by their letters and digits alone.  Every figure counts
    different values, so repeated and re-exported rows change nothing.  The number
    of tasks follows the number of records, so a task's memory does not grow with them.
    """
    tasks = clean.count() // TASK_ROWS + 1
    plate = F.upper(F.regexp_replace("vehicle_number", "[^A-Za-z0-9]", "")).alias("plate")

    def value(kind: str, of: F.Column, station: F.Column = F.lit(None), seen: F.Column = F.lit(None)) -> F.Column:
        return F.struct(F.lit(kind).alias("kind"), of.cast("string").alias("value"), station.cast("string").alias("station"), seen.cast("timestamp").alias("seen"))

    junction, station = F.col("junction_name"), F.col("police_station")
    values = F.array(
        value("record", F.col("id"), seen=F.col("created_datetime")), value("day", F.col("date")),
        value("junction", F.when(junction != NO_JUNCTION, junction)), value("station", F.when(station.isNotNull(), F.col("id")), station),
    )
    rows = clean.select(plate, F.inline(values)).where("plate <> '' AND value IS NOT NULL")
    spread = rows.withColumn("share", F.pmod(F.xxhash64("value"), F.lit(SHARES))).repartition(tasks, "plate", "share")
    different = spread.groupBy("plate", "share", "kind", "value", "station").agg(F.min("seen").alias("first"), F.max("seen").alias("last"))
    shares = different.groupBy("plate", "share", "kind", "station").agg(F.count("*").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
    totals = shares.repartition(tasks, "plate").groupBy("plate", "kind", "station").agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))

    def number(kind: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0))

    most = F.min(F.when(F.col("kind") == "station", F.struct((-F.col("n")).alias("less"), "station")))
    return totals.groupBy("plate").agg(
        number("record").alias("violations"), number("day").alias("active_days"), number("junction").alias("junctions"),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"), most["station"].alias("usual_station"),
    ).where("violations >= 2")
