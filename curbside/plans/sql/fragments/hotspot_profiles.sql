-- Hotspot profiles: named junctions with 10+ located rows, then DBSCAN clusters with 10+ rows.
WITH named AS (
  SELECT c.*, 0 AS grp, junction_name AS k_name, 0 AS k_label FROM clean_violations c
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND junction_name IS NOT NULL AND junction_name <> 'No Junction'
), clustered AS (
  SELECT c.*, 1 AS grp, CAST(NULL AS VARCHAR) AS k_name, l.label AS k_label
  FROM (SELECT c.*, row_number() OVER () AS pid FROM clean_violations c
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND junction_name = 'No Junction') c
  JOIN (SELECT DISTINCT latitude, longitude, label FROM dbscan_point_labels) l USING (latitude, longitude)
  WHERE l.label >= 0
), base AS (
  SELECT grp, k_name, k_label, latitude, longitude, center_count, police_station, vehicle_type,
         primary_violation, hour, day_of_week FROM named
  UNION ALL
  SELECT grp, k_name, k_label, latitude, longitude, center_count, police_station, vehicle_type,
         primary_violation, hour, day_of_week FROM clustered
), g AS (
  SELECT grp, k_name, k_label, avg(CAST(latitude AS DECIMAL(20,10))) AS lat, avg(CAST(longitude AS DECIMAL(20,10))) AS lon,
    count(*) AS n, avg(center_count) AS cc
  FROM base GROUP BY ALL HAVING count(*) >= 10
), st AS (SELECT grp, k_name, k_label, first(v ORDER BY c DESC, v) AS v FROM (
    SELECT grp, k_name, k_label, police_station AS v, count(*) AS c FROM base WHERE police_station IS NOT NULL GROUP BY ALL) GROUP BY ALL
), vt AS (SELECT grp, k_name, k_label, first(v ORDER BY c DESC, v) AS v FROM (
    SELECT grp, k_name, k_label, vehicle_type AS v, count(*) AS c FROM base WHERE vehicle_type IS NOT NULL GROUP BY ALL) GROUP BY ALL
), pv AS (SELECT grp, k_name, k_label, first(v ORDER BY c DESC, v) AS v FROM (
    SELECT grp, k_name, k_label, primary_violation AS v, count(*) AS c FROM base WHERE primary_violation IS NOT NULL GROUP BY ALL) GROUP BY ALL
), hr AS (SELECT grp, k_name, k_label, first(v ORDER BY c DESC, v) AS v FROM (
    SELECT grp, k_name, k_label, hour AS v, count(*) AS c FROM base WHERE hour IS NOT NULL GROUP BY ALL) GROUP BY ALL
), dy AS (SELECT grp, k_name, k_label, first(v ORDER BY c DESC, v) AS v FROM (
    SELECT grp, k_name, k_label, day_of_week AS v, count(*) AS c FROM base WHERE day_of_week IS NOT NULL GROUP BY ALL) GROUP BY ALL
)
SELECT g.grp, g.k_name, g.k_label,
  round_even(CAST(g.lat AS DOUBLE) * 1e6, 0) / 1e6 AS centroid_lat,
  round_even(CAST(g.lon AS DOUBLE) * 1e6, 0) / 1e6 AS centroid_lon,
  g.n AS violation_count,
  coalesce(round_even(g.cc * 100, 0) / 100, 0.0) AS center_count_mean,
  coalesce(st.v, 'Unknown') AS top_police_station,
  coalesce(vt.v, 'Unknown') AS top_vehicle_type,
  coalesce(pv.v, 'Unknown') AS top_violation,
  coalesce(hr.v, 0) AS peak_hour,
  coalesce(dy.v, 'Unknown') AS peak_day
FROM g
LEFT JOIN st ON st.grp = g.grp AND st.k_name IS NOT DISTINCT FROM g.k_name AND st.k_label = g.k_label
LEFT JOIN vt ON vt.grp = g.grp AND vt.k_name IS NOT DISTINCT FROM g.k_name AND vt.k_label = g.k_label
LEFT JOIN pv ON pv.grp = g.grp AND pv.k_name IS NOT DISTINCT FROM g.k_name AND pv.k_label = g.k_label
LEFT JOIN hr ON hr.grp = g.grp AND hr.k_name IS NOT DISTINCT FROM g.k_name AND hr.k_label = g.k_label
LEFT JOIN dy ON dy.grp = g.grp AND dy.k_name IS NOT DISTINCT FROM g.k_name AND dy.k_label = g.k_label
