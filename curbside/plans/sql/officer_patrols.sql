-- Records of an officer with at most an hour from each to the next.
WITH filed AS (
  SELECT created_by_id, created_datetime, id, junction_name,
    created_datetime - lag(created_datetime) OVER (PARTITION BY created_by_id ORDER BY created_datetime) AS gap
  FROM clean_violations WHERE created_by_id IS NOT NULL AND created_datetime IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > INTERVAL 1 HOUR)
    OVER (PARTITION BY created_by_id ORDER BY created_datetime) AS patrol
  FROM filed
)
SELECT created_by_id, min(created_datetime) AS patrol_start, max(created_datetime) AS patrol_end,
  count(DISTINCT id) AS records, count(DISTINCT junction_name) FILTER (WHERE junction_name <> 'No Junction') AS junctions
FROM numbered GROUP BY created_by_id, patrol
