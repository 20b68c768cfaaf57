-- Profile forecast: each hour's mean count (else the junction mean), rounded half-even, for the next seven days.
WITH j AS (SELECT junction_name, avg(violations) AS junction_avg FROM hourly GROUP BY 1),
jh AS (SELECT junction_name, hour, avg(violations) AS jh_avg FROM hourly GROUP BY 1, 2),
g AS (
  SELECT j.junction_name, CAST(a.as_of + INTERVAL (d) DAY AS DATE) AS date, h AS hour, j.junction_avg
  FROM j, as_of a, range(1, 8) AS r(d), range(0, 24) AS hh(h)
)
SELECT g.junction_name, g.date, dayname(g.date) AS day_name, CAST(g.hour AS INTEGER) AS hour,
  CAST(round_even(coalesce(jh.jh_avg, g.junction_avg), 0) AS INTEGER) AS predicted_violations
FROM g LEFT JOIN jh ON jh.junction_name = g.junction_name AND jh.hour = g.hour
