-- Kaplan-Meier estimate of the wait for action per station; open cases count until the last known time.
WITH timed AS (
  SELECT police_station, created_datetime, action_taken_timestamp FROM clean_violations
  WHERE police_station IS NOT NULL AND created_datetime IS NOT NULL
), ends AS (SELECT greatest(max(created_datetime), max(action_taken_timestamp)) AS last_seen FROM timed),
waits AS (
  SELECT police_station, action_taken_timestamp IS NOT NULL AS acted,
    greatest(date_diff('microsecond', created_datetime, coalesce(action_taken_timestamp, last_seen)), 0) / 3.6e9 AS wait
  FROM timed, ends
), counted AS (
  SELECT police_station, wait, count(*) FILTER (WHERE acted) AS d,
    sum(count(*)) OVER (PARTITION BY police_station ORDER BY wait DESC) AS r
  FROM waits GROUP BY 1, 2
), curve AS (
  SELECT police_station, wait, d, product(1 - d / r) OVER (PARTITION BY police_station ORDER BY wait) AS s FROM counted
), totals AS (SELECT police_station, count(*) AS violations, count(*) FILTER (WHERE NOT acted) AS open FROM waits GROUP BY 1)
SELECT police_station, any_value(violations) AS violations, any_value(open) AS open,
  1 - coalesce(min(s) FILTER (WHERE wait <= 24), 1) AS within_24h,
  1 - coalesce(min(s) FILTER (WHERE wait <= 72), 1) AS within_72h,
  1 - coalesce(min(s) FILTER (WHERE wait <= 168), 1) AS within_168h,
  min(wait) FILTER (WHERE d > 0 AND s <= 0.5 + 1e-9) AS median_hours
FROM curve JOIN totals USING (police_station) GROUP BY 1
