-- Plates with at least two different approved records.
WITH plates AS (
  SELECT upper(regexp_replace(vehicle_number, '[^A-Za-z0-9]', '', 'g')) AS plate, * FROM clean_violations
), stations AS (
  SELECT plate, police_station, count(DISTINCT id) AS n FROM plates WHERE police_station IS NOT NULL GROUP BY 1, 2
), usual AS (SELECT plate, arg_min(police_station, (-n, police_station)) AS usual_station FROM stations GROUP BY 1)
SELECT p.plate, count(DISTINCT id) AS violations, count(DISTINCT date) AS active_days,
  count(DISTINCT junction_name) FILTER (junction_name <> 'No Junction') AS junctions,
  min(created_datetime) AS first_seen, max(created_datetime) AS last_seen, any_value(usual_station) AS usual_station
FROM plates p LEFT JOIN usual u ON u.plate = p.plate WHERE p.plate <> '' GROUP BY 1 HAVING count(DISTINCT id) >= 2
