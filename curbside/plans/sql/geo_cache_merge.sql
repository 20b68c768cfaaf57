-- Stored lookup plus keys fetched since; stored keys keep their values, new keys
-- take the earliest fetch (then smallest road class, then distance, nulls last).
WITH s AS (
  SELECT CAST(round(CAST(split_part(geo_key, '_', 1) AS DECIMAL(20,10)) * 10000) AS BIGINT) AS lat_e4,
    CAST(round(CAST(split_part(geo_key, '_', 2) AS DECIMAL(20,10)) * 10000) AS BIGINT) AS lon_e4,
    road_class, nearby_poi_type, poi_distance_m
  FROM geo_attributes
), i AS (
  SELECT DISTINCT CAST(round(CAST(split_part(geo_key, '_', 1) AS DECIMAL(20,10)) * 10000) AS BIGINT) AS lat_e4,
    CAST(round(CAST(split_part(geo_key, '_', 2) AS DECIMAL(20,10)) * 10000) AS BIGINT) AS lon_e4,
    road_class, nearby_poi_type, poi_distance_m, fetched_at
  FROM geo_incoming
), pick AS (
  SELECT *, row_number() OVER (PARTITION BY lat_e4, lon_e4
    ORDER BY fetched_at, road_class NULLS LAST, poi_distance_m NULLS LAST, nearby_poi_type) AS r
  FROM i
), merged AS (
  SELECT lat_e4, lon_e4, road_class, nearby_poi_type, poi_distance_m, 'stored' AS source FROM s
  UNION ALL
  SELECT lat_e4, lon_e4, road_class, nearby_poi_type, poi_distance_m, 'incoming' AS source FROM pick
  WHERE r = 1 AND NOT EXISTS (SELECT 1 FROM s WHERE s.lat_e4 = pick.lat_e4 AND s.lon_e4 = pick.lon_e4)
)
SELECT lat_e4, lon_e4,
  CAST(lat_e4 // 10000 AS VARCHAR) || '.' || coalesce(nullif(rtrim(lpad(CAST(lat_e4 % 10000 AS VARCHAR), 4, '0'), '0'), ''), '0')
  || '_' ||
  CAST(lon_e4 // 10000 AS VARCHAR) || '.' || coalesce(nullif(rtrim(lpad(CAST(lon_e4 % 10000 AS VARCHAR), 4, '0'), '0'), ''), '0')
  AS geo_key,
  road_class, nearby_poi_type, poi_distance_m, source
FROM merged
