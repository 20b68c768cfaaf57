-- Median of each junction's counts by observed hour of day.
SELECT junction_name, quantile_cont(n, 0.5) AS alert_threshold FROM (
  SELECT junction_name, hour, count(*) AS n FROM clean_violations
  WHERE junction_name IS NOT NULL AND hour IS NOT NULL GROUP BY 1, 2)
GROUP BY junction_name
