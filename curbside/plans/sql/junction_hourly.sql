-- Hour-of-day counts for the ten junction names with the most clean rows.
WITH top AS (
  SELECT junction_name FROM clean_violations WHERE junction_name IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, junction_name LIMIT 10
)
SELECT junction_name, hour, count(*) AS violations
FROM clean_violations SEMI JOIN top USING (junction_name)
WHERE hour IS NOT NULL GROUP BY 1, 2
