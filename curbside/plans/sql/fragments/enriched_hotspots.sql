-- Hotspots with road class, capacity loss, POI type and choke proximity.
WITH j AS (
  SELECT h.*, g.lat_e4 IS NOT NULL AS hit, g.road_class AS rc, g.nearby_poi_type AS pt, g.poi_distance_m AS pd
  FROM hotspots h LEFT JOIN geo_lookup g
    ON g.lat_e4 = CAST(round_even(h.centroid_lat * 10000, 0) AS BIGINT)
   AND g.lon_e4 = CAST(round_even(h.centroid_lon * 10000, 0) AS BIGINT)
), k AS (
  SELECT * EXCLUDE (hit, rc, pt, pd),
    CASE WHEN hit THEN rc ELSE 'local' END AS road_class,
    CASE WHEN hit THEN pt ELSE 'none' END AS nearby_poi_type,
    1.0 / (1.0 + CASE WHEN hit THEN pd ELSE 500.0 END) AS p
  FROM j
)
SELECT * EXCLUDE (p),
  CASE road_class WHEN 'local' THEN 0.9 WHEN 'collector' THEN 0.6 WHEN 'sub_arterial' THEN 0.45
    WHEN 'arterial' THEN 0.3 ELSE 0.5 END AS road_capacity_loss_factor,
  CASE WHEN max(p) OVER () > min(p) OVER ()
       THEN round_even((p - min(p) OVER ()) / (max(p) OVER () - min(p) OVER ()) * 1000, 0) / 1000 ELSE 0.0 END
    AS choke_proximity_score
FROM k
