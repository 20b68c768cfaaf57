-- The twenty junction names with the most clean rows (ties by name).
SELECT junction_name FROM clean_violations WHERE junction_name IS NOT NULL
GROUP BY 1 ORDER BY count(*) DESC, junction_name LIMIT 20
