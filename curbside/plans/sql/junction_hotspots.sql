-- Named junctions with at least ten located clean rows: centroid, count, mean
-- policing presence, modal station/vehicle/violation/hour/day, risk score.
WITH base AS (
  SELECT * FROM clean_violations
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    AND junction_name IS NOT NULL AND junction_name <> 'No Junction'
), g AS (
  SELECT junction_name, avg(CAST(latitude AS DECIMAL(20,10))) AS lat, avg(CAST(longitude AS DECIMAL(20,10))) AS lon,
         count(*) AS n, avg(center_count) AS cc
  FROM base GROUP BY junction_name HAVING count(*) >= 10
), st AS (SELECT junction_name, first(v ORDER BY c DESC, v) AS v FROM (
    SELECT junction_name, police_station AS v, count(*) AS c FROM base WHERE police_station IS NOT NULL GROUP BY 1, 2) GROUP BY 1
), vt AS (SELECT junction_name, first(v ORDER BY c DESC, v) AS v FROM (
    SELECT junction_name, vehicle_type AS v, count(*) AS c FROM base WHERE vehicle_type IS NOT NULL GROUP BY 1, 2) GROUP BY 1
), pv AS (SELECT junction_name, first(v ORDER BY c DESC, v) AS v FROM (
    SELECT junction_name, primary_violation AS v, count(*) AS c FROM base WHERE primary_violation IS NOT NULL GROUP BY 1, 2) GROUP BY 1
), hr AS (SELECT junction_name, first(v ORDER BY c DESC, v) AS v FROM (
    SELECT junction_name, hour AS v, count(*) AS c FROM base WHERE hour IS NOT NULL GROUP BY 1, 2) GROUP BY 1
), dy AS (SELECT junction_name, first(v ORDER BY c DESC, v) AS v FROM (
    SELECT junction_name, day_of_week AS v, count(*) AS c FROM base WHERE day_of_week IS NOT NULL GROUP BY 1, 2) GROUP BY 1
)
SELECT g.junction_name,
  round_even(CAST(g.lat AS DOUBLE) * 1e6, 0) / 1e6 AS centroid_lat,
  round_even(CAST(g.lon AS DOUBLE) * 1e6, 0) / 1e6 AS centroid_lon,
  g.n AS violation_count,
  coalesce(round_even(g.cc * 100, 0) / 100, 0.0) AS center_count_mean,
  coalesce(st.v, 'Unknown') AS top_police_station,
  coalesce(vt.v, 'Unknown') AS top_vehicle_type,
  coalesce(pv.v, 'Unknown') AS top_violation,
  coalesce(hr.v, 0) AS peak_hour,
  coalesce(dy.v, 'Unknown') AS peak_day,
  ((((100 * g.n) * 10) // (max(g.n) OVER ()) + CASE WHEN 2 * (((100 * g.n) * 10) % (max(g.n) OVER ())) > (max(g.n) OVER ()) OR (2 * (((100 * g.n) * 10) % (max(g.n) OVER ())) = (max(g.n) OVER ()) AND (((100 * g.n) * 10) // (max(g.n) OVER ())) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) AS risk_score
FROM g
LEFT JOIN st USING (junction_name) LEFT JOIN vt USING (junction_name) LEFT JOIN pv USING (junction_name)
LEFT JOIN hr USING (junction_name) LEFT JOIN dy USING (junction_name)
