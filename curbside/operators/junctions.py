"""Junctions over place and time: assignment of records, surges, monthly ranking and patrol windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions.expressions import haversine_km
from curbside.functions.frames import with_scalars
from curbside.operators.clean import located, named_located

#: Rows at a recorded name before it has a site, and how far from it they may lie.
SITE_ROWS = 10
NEAR_KM = 0.5
#: Lower-cased names that stand for no junction.
PLACEHOLDERS = ("", "no junction", "unknown")
CELL_DEGREES = 0.005
KM_PER_DEGREE = 111.19
SURGE_DAYS = 28
SURGE_LEAST = 5
SURGE_DEVIATIONS = 3
HOTSPOT_ROWS = 10
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def plain_name(name: Column) -> Column:
    """Name without surrounding white space, lower-cased; null if it stands for no junction."""
    plain = F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))
    return F.when(~plain.isin(*PLACEHOLDERS), plain)


def junction_sites(rows: DataFrame) -> DataFrame:
    """(site, site_lat, site_lon): median place of every recorded name with enough rows."""
    middle = [F.percentile(c, F.lit(0.5)).alias(a) for c, a in (("latitude", "site_lat"), ("longitude", "site_lon"))]
    sites = rows.where("recorded IS NOT NULL").groupBy(F.col("recorded").alias("site")).agg(F.count("*").alias("n"), *middle)
    return sites.where(F.col("n") >= SITE_ROWS).drop("n")


def sites_by_cell(sites: DataFrame) -> DataFrame:
    """(cell_lat, cell_lon, sites): the sites that can be near to a point of each grid cell."""
    high = F.lit(NEAR_KM / KM_PER_DEGREE * 1.01)
    # Degrees of longitude grow shorter towards the poles; there a site reaches over more cells.
    wide = F.least(high / F.greatest(F.cos(F.radians(F.abs("site_lat") + high)), F.lit(1e-6)), F.lit(360.0))

    def cells(middle: str, reach: Column) -> Column:
        return F.explode(F.sequence(F.floor((F.col(middle) - reach) / CELL_DEGREES), F.floor((F.col(middle) + reach) / CELL_DEGREES)))

    spread = sites.withColumn("cell_lat", cells("site_lat", high)).withColumn("cell_lon", cells("site_lon", wide))
    return spread.groupBy("cell_lat", "cell_lon").agg(F.collect_list(F.struct("site", "site_lat", "site_lon")).alias("sites"))


def assign_junctions(clean: DataFrame) -> DataFrame:
    """(id, recorded, assigned, distance_m, outcome) of every located row.

    A row keeps its recorded junction if that one's site is within 500 m or unknown, else it goes to the nearest site within
    500 m, the first by name if several are equally near.  Sites are one row per
    junction, looked up by grid cell and by name, so rows are neither paired with all
    sites nor grouped; where the sites are small Spark broadcasts them.
    """
    rows = located(clean).select("id", "latitude", "longitude", plain_name(F.col("junction_name")).alias("recorded"))
    sites = junction_sites(rows)
    cell = [F.floor(F.col(c) / CELL_DEGREES).alias(a) for c, a in (("latitude", "cell_lat"), ("longitude", "cell_lon"))]
    rows = rows.select("*", *cell).join(sites_by_cell(sites), ["cell_lat", "cell_lon"], "left")
    rows = rows.join(sites.withColumnRenamed("site", "recorded"), "recorded", "left")

    def away(lat: Column, lon: Column) -> Column:
        return haversine_km(F.col("latitude"), F.col("longitude"), lat, lon)

    measured = F.transform("sites", lambda s: F.struct(away(s["site_lat"], s["site_lon"]).alias("km"), s["site"].alias("site")))
    rows = rows.withColumn("nearest", F.array_min(F.filter(measured, lambda s: s["km"] <= NEAR_KM)))
    rows = rows.withColumn("own_km", F.when(F.col("site_lat").isNotNull(), away(F.col("site_lat"), F.col("site_lon"))))
    stays = F.col("recorded").isNotNull() & (F.col("own_km").isNull() | (F.col("own_km") <= NEAR_KM))
    rows = rows.withColumn("assigned", F.when(stays, F.col("recorded")).otherwise(F.col("nearest.site")))
    km = F.when(stays, F.col("own_km")).otherwise(F.col("nearest.km"))
    outcome = (
        F.when(F.col("assigned").isNull(), "unplaced").when(F.col("recorded").isNull(), "recovered")
        .when(F.col("assigned") == F.col("recorded"), "kept").otherwise("moved")
    )
    return rows.select("id", "recorded", "assigned", F.round(km * 1000, 1).alias("distance_m"), outcome.alias("outcome"))


def surge_days(clean: DataFrame) -> DataFrame:
    """Days on which a junction had far more violations than in the 28 calendar days before.

    Only days with rows are stored; the others count as zeros through the divisor.
    """
    daily = clean.where("date IS NOT NULL AND junction_name IS NOT NULL").groupBy("junction_name", "date").agg(F.count("*").alias("violations"))
    daily = daily.withColumn("day", F.unix_date("date"))
    before = Window.partitionBy("junction_name").orderBy("day").rangeBetween(-SURGE_DAYS, -1)
    total = F.coalesce(F.sum("violations").over(before), F.lit(0))
    squares = F.coalesce(F.sum(F.col("violations") * F.col("violations")).over(before), F.lit(0))
    found = daily.select("*", total.alias("total"), squares.alias("squares"))
    # In whole numbers up to the root, so equal counts have a deviation of exactly 0.
    spread = F.sqrt((SURGE_DAYS * F.col("squares") - F.col("total") * F.col("total")) / (SURGE_DAYS * (SURGE_DAYS - 1)))
    found = found.select("*", (F.col("total") / SURGE_DAYS).alias("baseline_mean"), spread.alias("baseline_std"))
    found = with_scalars(found, daily.agg(F.min("day").alias("first_day")))
    limit = F.col("baseline_mean") + SURGE_DEVIATIONS * F.col("baseline_std") + 1e-9
    surge = (F.col("day") >= F.col("first_day") + SURGE_DAYS) & (F.col("violations") >= SURGE_LEAST) & (F.col("violations") > limit)
    return found.where(surge).select("junction_name", "date", "violations", "baseline_mean", "baseline_std")


def hotspot_history(clean: DataFrame) -> DataFrame:
    """Named junction hotspots of each calendar month against those of the month before."""
    rows = named_located(clean).where("date IS NOT NULL")
    monthly = rows.groupBy(F.trunc("date", "month").alias("month"), "junction_name").agg(F.count("*").alias("violation_count"))
    by_size = Window.partitionBy("month").orderBy(F.desc("violation_count"), "junction_name")  # one row per junction
    ranked = monthly.where(F.col("violation_count") >= HOTSPOT_ROWS).select("month", "junction_name", F.row_number().over(by_size).alias("rank"))
    before = ranked.select(F.add_months("month", 1).alias("month"), "junction_name", F.col("rank").alias("previous_rank"))
    both = ranked.join(before, ["month", "junction_name"], "full").join(monthly, ["month", "junction_name"], "left")
    both = with_scalars(both, monthly.agg(F.min("month").alias("earliest"), F.max("month").alias("latest"))).where("month <= latest")
    movement = F.when(F.col("rank").isNull(), "gone").when(F.col("previous_rank").isNull(), "new").otherwise("kept")
    return both.select(
        "month", "junction_name", F.coalesce("violation_count", F.lit(0)).alias("violation_count"), "rank", "previous_rank",
        F.when(F.col("month") > F.col("earliest"), movement).alias("movement"),
    )


def patrol_timetable(clean: DataFrame, junctions: int = 10, offset_minutes: int = 330) -> DataFrame:
    """Busiest two hours of each weekday at the busiest junctions, on a clock ``offset_minutes`` ahead of UTC."""
    rows = clean.where(plain_name(F.col("junction_name")).isNotNull())
    top = rows.groupBy("junction_name").count().orderBy(F.desc("count"), "junction_name").limit(junctions)
    seconds = F.unix_seconds("created_datetime") + 60 * offset_minutes
    day = F.floor(seconds / 86400)
    timed = rows.where("created_datetime IS NOT NULL").join(F.broadcast(top.select("junction_name")), "junction_name")  # a few rows
    weekday, hour = F.pmod(day + 3, F.lit(7)), F.floor((seconds - day * 86400) / 3600)  # day 0 was a Thursday
    hourly = timed.groupBy("junction_name", weekday.cast("int").alias("day_num"), hour.cast("int").alias("hour")).agg(F.count("*").alias("n"))
    # An hour belongs to the window that begins with it and to the one before.
    windows = hourly.select("*", F.explode(F.array(F.col("hour") - 1, F.col("hour"))).alias("start")).where("start BETWEEN 0 AND 22")
    windows = windows.groupBy("junction_name", "day_num", "start").agg(F.sum("n").alias("in_window"))
    best = windows.groupBy("junction_name", "day_num").agg(F.min(F.struct((-F.col("in_window")).alias("less"), "start")).alias("best"))
    days = hourly.groupBy("junction_name", "day_num").agg(F.sum("n").alias("day_violations"))
    names = F.array(*map(F.lit, WEEKDAYS))
    return best.join(days, ["junction_name", "day_num"]).select(
        "junction_name", "day_num", F.get(names, F.col("day_num")).alias("day_name"), F.col("best.start").alias("window_start"),
        (-F.col("best.less")).alias("window_violations"), "day_violations",
    )
