-- Caseload per filing officer.
SELECT created_by_id, count(*) AS violations, count(*) FILTER (WHERE unactioned_violation) AS unactioned,
  count(DISTINCT junction_name) AS junctions, count(DISTINCT police_station) AS stations,
  avg(enforcement_lag_hours) AS avg_lag_hours
FROM clean_violations WHERE created_by_id IS NOT NULL GROUP BY 1
