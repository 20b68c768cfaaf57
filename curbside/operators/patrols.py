"""Officers' patrols, and which hotspots each station's officers should cover."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from curbside.operators.clean import NO_JUNCTION

PATROL_GAP_S = 3600


def officer_patrols(clean: DataFrame, gap_s: int = PATROL_GAP_S) -> DataFrame:
    """One row per patrol: an officer's records with at most ``gap_s`` seconds from each to the next, also over midnight.

    Repeated rows change nothing.  Rows are put in order by officer and day, so
    a busy account spreads over many tasks; what a day needs from earlier ones,
    the last record and the last start of a patrol, comes from one row per day.
    (A session window can't do this: it counts a value again for each of the
    partial sessions it joins.)
    """
    at, day = F.col("created_datetime"), ["created_by_id", "day"]
    rows = clean.where("created_by_id IS NOT NULL AND created_datetime IS NOT NULL").select(
        "created_by_id", "id", "junction_name", "created_datetime", F.floor(F.unix_seconds(at) / 86400).alias("day")
    )
    in_day, earlier = Window.partitionBy(*day).orderBy("created_datetime"), Window.partitionBy("created_by_id").orderBy("day")
    days = rows.groupBy(*day).agg(F.max(at).alias("last")).select(*day, F.lag("last").over(earlier).alias("last_before"))
    before = F.coalesce(F.lag(at).over(in_day), "last_before")
    starts = before.isNull() | (F.unix_micros(at) - F.unix_micros(before) > gap_s * 1_000_000)
    marked = rows.join(days, day).withColumn("start", F.when(starts, at))
    begun = marked.groupBy(*day).agg(F.max("start").alias("start")).select(
        *day, F.last("start", ignorenulls=True).over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("begun_before")
    )
    begin = F.coalesce(F.last("start", ignorenulls=True).over(in_day), "begun_before")
    return marked.join(begun, day).withColumn("patrol_start", begin).groupBy("created_by_id", "patrol_start").agg(
        F.max(at).alias("patrol_end"), F.count_distinct("id").alias("records"),
        F.count_distinct(F.when(F.col("junction_name") != NO_JUNCTION, F.col("junction_name"))).alias("junctions"),
    )


def deployment_plan(hotspots: DataFrame, relief: DataFrame, priority: DataFrame) -> DataFrame:
    """Which of its hotspots each station covers with its officers, for the largest total relief.

    A hotspot takes all officers it requires or none.  Stations are planned
    side by side; each has as many rows as hotspots, not as violations.
    """

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        """Best relief for every number of officers, hotspot by hotspot, then the choices read from the end."""
        free = int(rows["station_officers"].iloc[0])
        best, taken = np.zeros(free + 1), []
        for need, gain in zip(rows["officers_required"], rows["expected_relief_pct"]):
            other = np.full(free + 1, -np.inf)
            if need <= free:
                other[need:] = best[: free + 1 - need] + gain
            taken.append(other > best)
            best = np.maximum(best, other)
        covered = np.zeros(len(rows), bool)
        for i in range(len(rows) - 1, -1, -1):
            if taken[i][free]:
                covered[i] = True
                free -= int(rows["officers_required"].iloc[i])
        return rows.assign(covered=covered, station_relief=float(rows["expected_relief_pct"][covered].sum()))

    stations = priority.select("police_station", F.col("recommended_officers").alias("station_officers"))
    spots = hotspots.select("cluster_id", F.col("top_junction").alias("junction_name"), F.col("top_police_station").alias("police_station"))
    rows = (
        spots.join(relief.select("cluster_id", "officers_required", "expected_relief_pct"), "cluster_id")
        .join(stations, "police_station", "left")
        .select(*spots.columns, F.col("officers_required").cast("int"), "expected_relief_pct",
                F.coalesce("station_officers", F.lit(0)).cast("int").alias("station_officers"))
    )
    planned = StructType([*rows.schema, StructField("covered", BooleanType()), StructField("station_relief", DoubleType())])
    return rows.groupBy("police_station").applyInPandas(plan, planned)
