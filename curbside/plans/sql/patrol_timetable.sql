-- Busiest two hours of each weekday at the ten busiest junctions, on a clock five and a half hours ahead of UTC.
WITH named AS (
  SELECT junction_name, created_datetime + INTERVAL 330 MINUTE AS local FROM clean_violations
  WHERE lower(regexp_replace(junction_name, '^\s+|\s+$', '', 'g')) NOT IN ('', 'no junction', 'unknown')
), top AS (SELECT junction_name FROM named GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10),
timed AS (
  SELECT junction_name, CAST(isodow(local) - 1 AS INTEGER) AS day_num, dayname(local) AS day_name, hour(local) AS h
  FROM named JOIN top USING (junction_name) WHERE local IS NOT NULL
), windows AS (
  SELECT junction_name, day_num, day_name, s.h AS start, count(*) FILTER (timed.h IN (s.h, s.h + 1)) AS n, count(*) AS day_violations
  FROM timed CROSS JOIN (SELECT unnest(range(23)) AS h) s GROUP BY 1, 2, 3, 4
)
SELECT junction_name, day_num, day_name, CAST(arg_min(start, (-n, start)) AS INTEGER) AS window_start,
  max(n) AS window_violations, any_value(day_violations) AS day_violations
FROM windows GROUP BY 1, 2, 3
