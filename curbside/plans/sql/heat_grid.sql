-- Located clean rows per 0.005-degree map cell.
SELECT CAST(floor(latitude / 0.005) AS BIGINT) AS cell_lat, CAST(floor(longitude / 0.005) AS BIGINT) AS cell_lon,
  count(*) AS violations
FROM clean_violations WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
