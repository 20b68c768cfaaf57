-- Hourly counts per junction over clean rows, as the stream keeps them.
SELECT junction_name, date_trunc('hour', created_datetime) AS window_start, count(*) AS violations
FROM clean_violations WHERE junction_name IS NOT NULL AND created_datetime IS NOT NULL GROUP BY 1, 2
