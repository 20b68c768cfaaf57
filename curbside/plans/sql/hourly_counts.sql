-- Counts per junction, date and hour for the twenty busiest junction names.
WITH top AS (
  SELECT junction_name FROM clean_violations WHERE junction_name IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, junction_name LIMIT 20
)
SELECT junction_name, date, hour, CAST(isodow(date) - 1 AS INTEGER) AS day_num, CAST(month(date) AS INTEGER) AS month,
  count(*) AS violations
FROM clean_violations SEMI JOIN top USING (junction_name)
WHERE date IS NOT NULL GROUP BY junction_name, date, hour
