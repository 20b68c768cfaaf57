-- Stored road lookup with integer coordinate keys.
SELECT CAST(round(CAST(split_part(geo_key, '_', 1) AS DECIMAL(20,10)) * 10000) AS BIGINT) AS lat_e4,
  CAST(round(CAST(split_part(geo_key, '_', 2) AS DECIMAL(20,10)) * 10000) AS BIGINT) AS lon_e4,
  road_class, nearby_poi_type, poi_distance_m
FROM geo_attributes
