-- Daily totals of the forecast junctions with trailing means over observed days.
WITH top AS (
  SELECT junction_name FROM clean_violations WHERE junction_name IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, junction_name LIMIT 20
), d AS (
  SELECT junction_name, date, count(*) AS daily_total
  FROM clean_violations SEMI JOIN top USING (junction_name) WHERE date IS NOT NULL GROUP BY 1, 2
)
SELECT junction_name, date, daily_total,
  avg(daily_total) OVER (PARTITION BY junction_name ORDER BY date ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_3d_avg,
  avg(daily_total) OVER (PARTITION BY junction_name ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_7d_avg,
  CAST(lag(daily_total) OVER (PARTITION BY junction_name ORDER BY date) AS DOUBLE) AS lag_1d
FROM d
