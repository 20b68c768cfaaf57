-- Share of observed days each junction is active, and the spread of its hours.
WITH d AS (SELECT * FROM clean_violations WHERE date IS NOT NULL)
SELECT junction_name, count(*) AS rows, count(DISTINCT date) AS active_days,
  count(DISTINCT date) / (SELECT count(DISTINCT date) FROM d) AS chronicity, stddev_samp(hour) AS hour_std
FROM d WHERE junction_name IS NOT NULL GROUP BY junction_name
