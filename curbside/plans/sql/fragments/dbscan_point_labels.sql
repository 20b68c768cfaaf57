-- DBSCAN of the mid-block points: cores have 10 points within reach, cores
-- within reach share a cluster (minimum-label propagation), border points take
-- the lowest cluster number; clusters are numbered by their smallest core id.
WITH RECURSIVE nb AS (SELECT a AS pid, count(*) AS n FROM point_pairs GROUP BY a),
core AS (SELECT pid FROM nb WHERE n >= 10),
ce AS (SELECT a, b FROM point_pairs WHERE a IN (SELECT pid FROM core) AND b IN (SELECT pid FROM core)),
reach(pid, l) AS (
  SELECT pid, pid FROM core
  UNION
  SELECT ce.b, reach.l FROM reach JOIN ce ON ce.a = reach.pid
),
comp AS (SELECT pid, min(l) AS c FROM reach GROUP BY pid),
num AS (
  SELECT c, row_number() OVER (ORDER BY min(p.id)) - 1 AS label
  FROM comp JOIN midblock_points p USING (pid) GROUP BY c
),
core_label AS (SELECT comp.pid, num.label FROM comp JOIN num USING (c)),
border AS (
  SELECT pp.a AS pid, min(cl.label) AS label FROM point_pairs pp JOIN core_label cl ON cl.pid = pp.b
  WHERE pp.a NOT IN (SELECT pid FROM core) GROUP BY pp.a
)
SELECT p.pid, p.id, p.latitude, p.longitude,
  CAST(coalesce(cl.label, b.label, -1) AS INTEGER) AS label, cl.pid IS NOT NULL AS is_core
FROM midblock_points p LEFT JOIN core_label cl USING (pid) LEFT JOIN border b USING (pid)
