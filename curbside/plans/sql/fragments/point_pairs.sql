-- Ordered point pairs within 0.5 km (haversine, radius 6371 km), self-pairs included.
SELECT a.pid AS a, b.pid AS b
FROM midblock_points a JOIN midblock_points b
  ON abs(a.latitude - b.latitude) < 0.01
 AND 2 * 6371 * asin(sqrt(least(1.0,
       pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
       + cos(radians(a.latitude)) * cos(radians(b.latitude))
         * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) <= 0.5
