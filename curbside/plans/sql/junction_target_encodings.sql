-- Junction, junction-hour and junction-weekday statistics of the hourly counts.
WITH top AS (
  SELECT junction_name FROM clean_violations WHERE junction_name IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, junction_name LIMIT 20
), h AS (
  SELECT junction_name, date, hour, CAST(isodow(date) - 1 AS INTEGER) AS day_num, count(*) AS violations
  FROM clean_violations SEMI JOIN top USING (junction_name) WHERE date IS NOT NULL GROUP BY 1, 2, 3
)
SELECT junction_name, date, hour,
  avg(violations) OVER (PARTITION BY junction_name) AS junction_avg,
  coalesce(stddev_samp(violations) OVER (PARTITION BY junction_name), 0) AS junction_std,
  quantile_cont(violations, 0.5) OVER (PARTITION BY junction_name) AS junction_median,
  max(violations) OVER (PARTITION BY junction_name) AS junction_max,
  avg(violations) OVER (PARTITION BY junction_name, hour) AS jh_avg,
  coalesce(stddev_samp(violations) OVER (PARTITION BY junction_name, hour), 0) AS jh_std,
  avg(violations) OVER (PARTITION BY junction_name, day_num) AS jd_avg
FROM h
