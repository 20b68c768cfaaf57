-- Caseload totals per station over clean rows, as the stream keeps them.
SELECT police_station, count(*) AS violations, count(*) FILTER (WHERE unactioned_violation) AS unactioned,
  coalesce(sum(enforcement_lag_hours), 0.0) AS lag_sum, count(enforcement_lag_hours) AS lag_count,
  CASE WHEN count(enforcement_lag_hours) > 0 THEN sum(enforcement_lag_hours) / count(enforcement_lag_hours) END
    AS avg_lag_hours
FROM clean_violations WHERE police_station IS NOT NULL GROUP BY 1
