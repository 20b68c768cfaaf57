-- Counts per forecast junction, date and hour.
SELECT junction_name, date, hour, CAST(isodow(date) - 1 AS INTEGER) AS day_num, CAST(month(date) AS INTEGER) AS month,
  count(*) AS violations
FROM clean_violations SEMI JOIN forecast_junctions USING (junction_name)
WHERE date IS NOT NULL GROUP BY junction_name, date, hour
