-- Violations per station and ISO week, with the change from the previous observed week.
WITH w AS (
  SELECT police_station, CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(weekofyear(date) AS INTEGER) AS week,
    count(*) AS violations
  FROM clean_violations WHERE police_station IS NOT NULL AND created_datetime IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, violations - lag(violations) OVER (PARTITION BY police_station ORDER BY iso_year, week) AS change FROM w
