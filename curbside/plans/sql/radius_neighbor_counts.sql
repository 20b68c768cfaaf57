-- Points within 0.5 km of each mid-block point, and the ordered pair total.
SELECT p.id, p.latitude, p.longitude, n.neighbors, (SELECT count(*) FROM point_pairs) AS total_pairs
FROM midblock_points p JOIN (SELECT a AS pid, count(*) AS neighbors FROM point_pairs GROUP BY a) n USING (pid)
