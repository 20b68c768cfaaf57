-- Named junction hotspots whose centroid lies within 0.5 km of a core point of
-- a density cluster: per (junction, cluster) the violations of each, the
-- violations at core points within reach and the nearest core distance.
WITH j AS (
  SELECT k_name AS junction_name, violation_count AS junction_violations, centroid_lat, centroid_lon
  FROM hotspot_profiles WHERE grp = 0
), sizes AS (
  SELECT label, count(*) AS cluster_violations FROM dbscan_point_labels WHERE label >= 0 GROUP BY label
), near AS (
  SELECT j.junction_name, j.junction_violations, c.label,
    2 * 6371 * asin(sqrt(least(1.0,
       pow(sin((radians(c.latitude) - radians(j.centroid_lat)) / 2), 2)
       + cos(radians(j.centroid_lat)) * cos(radians(c.latitude))
         * pow(sin((radians(c.longitude) - radians(j.centroid_lon)) / 2), 2)))) AS d
  FROM j JOIN dbscan_point_labels c ON c.is_core AND abs(c.latitude - j.centroid_lat) < 0.01
)
SELECT junction_name, CAST(junction_violations AS BIGINT) AS junction_violations, CAST(label AS INTEGER) AS cluster_label,
  CAST(cluster_violations AS BIGINT) AS cluster_violations, CAST(count(*) AS BIGINT) AS core_violations_within,
  round_even(min(d) * 1000, 0) / 1000 AS nearest_core_km
FROM near JOIN sizes USING (label) WHERE d <= 0.5
GROUP BY junction_name, junction_violations, label, cluster_violations
