"""curbside: parking-violation analytics on Spark.

From one table of geotagged violation records the package finds hotspots
(named junctions and distributed density clusters), enriches them with road
attributes, ranks police stations, forecasts hourly violations and turns the
results into congestion and priority scores, staffing schedules, alerts and a
report.  Every job is a DataFrame plan; see ``curbside.plans.jobs``.
"""

__version__ = "0.2.0"
