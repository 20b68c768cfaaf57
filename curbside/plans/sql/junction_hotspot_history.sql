-- Named junction hotspots of each month beside those of the month before.
WITH counts AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, junction_name, count(*) AS n FROM clean_violations
  WHERE date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND junction_name <> 'No Junction' GROUP BY 1, 2
), hot AS (
  SELECT month, junction_name, CAST(row_number() OVER (PARTITION BY month ORDER BY n DESC, junction_name) AS INTEGER) AS rank
  FROM counts WHERE n >= 10
), months AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month, min(month) AS earliest FROM counts
), listed AS (
  SELECT DISTINCT m.month, m.earliest, h.junction_name FROM months m JOIN hot h ON h.month IN (m.month, m.month - INTERVAL 1 MONTH)
)
SELECT l.month, l.junction_name, coalesce(c.n, 0) AS violation_count, h.rank, p.rank AS previous_rank,
  CASE WHEN l.month = l.earliest THEN NULL WHEN h.rank IS NULL THEN 'gone' WHEN p.rank IS NULL THEN 'new' ELSE 'kept' END AS movement
FROM listed l LEFT JOIN counts c USING (month, junction_name) LEFT JOIN hot h USING (month, junction_name)
LEFT JOIN hot p ON p.junction_name = l.junction_name AND p.month = l.month - INTERVAL 1 MONTH
