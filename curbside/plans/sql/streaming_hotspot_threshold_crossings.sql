-- For each named junction with ten located, timed rows: the 10th earliest creation time.
WITH r AS (
  SELECT junction_name, created_datetime,
    row_number() OVER (PARTITION BY junction_name ORDER BY created_datetime) AS k,
    count(*) OVER (PARTITION BY junction_name) AS total_rows
  FROM clean_violations
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND created_datetime IS NOT NULL
    AND junction_name IS NOT NULL AND junction_name <> 'No Junction'
)
SELECT junction_name, created_datetime AS crossed_at, total_rows FROM r WHERE k = 10
