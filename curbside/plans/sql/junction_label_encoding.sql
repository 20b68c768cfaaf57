-- Zero-based ids of the forecast junctions in code-point order.
WITH top AS (
  SELECT junction_name FROM clean_violations WHERE junction_name IS NOT NULL AND date IS NOT NULL
    AND junction_name IN (SELECT junction_name FROM clean_violations WHERE junction_name IS NOT NULL
                          GROUP BY 1 ORDER BY count(*) DESC, junction_name LIMIT 20)
  GROUP BY 1
)
SELECT junction_name, CAST(row_number() OVER (ORDER BY junction_name COLLATE "binary") - 1 AS INTEGER) AS junction_id
FROM top
