-- Days far above a junction's preceding 28 calendar days, over a dense table of all days.
WITH dated AS (SELECT junction_name, date FROM clean_violations WHERE date IS NOT NULL AND junction_name IS NOT NULL),
ends AS (SELECT min(date) AS first, max(date) AS last FROM dated),
days AS (SELECT CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS date FROM ends),
counts AS (
  SELECT j.junction_name, d.date, count(v.date) AS violations
  FROM (SELECT DISTINCT junction_name FROM dated) j CROSS JOIN days d
  LEFT JOIN dated v ON v.junction_name = j.junction_name AND v.date = d.date GROUP BY 1, 2
), based AS (
  SELECT *, avg(violations) OVER w AS baseline_mean, stddev_samp(violations) OVER w AS baseline_std, count(*) OVER w AS n
  FROM counts WINDOW w AS (PARTITION BY junction_name ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT junction_name, date, violations, baseline_mean, baseline_std FROM based
WHERE n = 28 AND violations >= 5 AND violations > baseline_mean + 3 * baseline_std + 1e-9
