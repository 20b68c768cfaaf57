-- Getis-Ord Gi* of each occupied map cell, from pairs of neighbouring cells.
WITH cells AS (
  SELECT CAST(floor(latitude / 0.005) AS BIGINT) AS cell_lat, CAST(floor(longitude / 0.005) AS BIGINT) AS cell_lon, count(*) AS x
  FROM clean_violations WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0) GROUP BY 1, 2
), overall AS (SELECT count(*) AS n, avg(x) AS m, stddev_pop(x) AS s FROM cells),
blocks AS (
  SELECT a.cell_lat, a.cell_lon, a.x, sum(b.x) AS block, count(*) AS w
  FROM cells a JOIN cells b ON abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1 GROUP BY 1, 2, 3
), scored AS (
  SELECT *, CASE WHEN s > 0 AND w < n THEN round((block - m * w) / (s * sqrt((n * w - w * w) / (n - 1))), 4) END AS z FROM blocks, overall
)
SELECT cell_lat, cell_lon, x AS violations, block AS block_violations, z AS z_score, coalesce(z >= 1.96, false) AS hot FROM scored
