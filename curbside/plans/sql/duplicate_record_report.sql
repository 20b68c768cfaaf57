-- Ids on two or more rows, with their distinct versions and statuses.
WITH v AS (SELECT id, validation_status, count(*) AS n FROM (SELECT * FROM violations) x
           GROUP BY ALL),
d AS (SELECT DISTINCT * FROM violations)
SELECT r.id, r.rows, dd.distinct_rows, coalesce(st.statuses, CAST([] AS VARCHAR[])) AS statuses,
  dd.distinct_rows > 1 AS conflicting
FROM (SELECT id, count(*) AS rows FROM violations GROUP BY id HAVING count(*) >= 2) r
JOIN (SELECT id, count(*) AS distinct_rows FROM d GROUP BY id) dd USING (id)
LEFT JOIN (SELECT id, list_sort(list(DISTINCT validation_status) FILTER (WHERE validation_status IS NOT NULL)) AS statuses
           FROM violations GROUP BY id) st USING (id)
