-- Per station: the named junctions it owns (it files most of their violations;
-- ties go to the alphabetically first station), the load there, the part it
-- files itself and its share, what it files at junctions owned by others and
-- the other station filing most at its junctions.
WITH js AS (
  SELECT junction_name, police_station, count(*) AS n FROM clean_violations
  WHERE junction_name IS NOT NULL AND junction_name <> 'No Junction' AND police_station IS NOT NULL
  GROUP BY junction_name, police_station
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY junction_name ORDER BY n DESC, police_station) AS rk,
         sum(n) OVER (PARTITION BY junction_name) AS total
  FROM js
), owners AS (
  SELECT junction_name, police_station AS owner, n AS self_n, total FROM ranked WHERE rk = 1
), owned AS (
  SELECT owner AS police_station, count(*) AS owned_junctions, sum(total) AS at_owned, sum(self_n) AS self_n
  FROM owners GROUP BY owner
), others AS (
  SELECT ranked.police_station, ranked.n, owners.owner FROM ranked JOIN owners USING (junction_name) WHERE ranked.rk > 1
), elsewhere AS (
  SELECT police_station, sum(n) AS filed_elsewhere FROM others GROUP BY police_station
), rivals AS (
  SELECT owner, police_station, sum(n) AS m FROM others GROUP BY owner, police_station
), top_rival AS (
  SELECT owner AS police_station, police_station AS top_other_station, m AS top_other_violations FROM (
    SELECT *, row_number() OVER (PARTITION BY owner ORDER BY m DESC, police_station) AS rr FROM rivals) WHERE rr = 1
), j AS (
  SELECT st.police_station, coalesce(owned_junctions, 0) AS owned_junctions, coalesce(at_owned, 0) AS at_owned,
         coalesce(self_n, 0) AS self_n, coalesce(filed_elsewhere, 0) AS filed_elsewhere,
         top_other_station, top_other_violations
  FROM (SELECT DISTINCT police_station FROM js) st
  LEFT JOIN owned USING (police_station) LEFT JOIN elsewhere USING (police_station) LEFT JOIN top_rival USING (police_station)
)
SELECT police_station, CAST(owned_junctions AS BIGINT) AS owned_junctions, CAST(at_owned AS BIGINT) AS violations_at_owned,
  CAST(self_n AS BIGINT) AS filed_by_self, CAST(at_owned - self_n AS BIGINT) AS filed_by_others,
  CASE WHEN at_owned > 0 THEN (((self_n) * 1000) // (at_owned) + CASE WHEN 2 * (((self_n) * 1000) % (at_owned)) > (at_owned) OR (2 * (((self_n) * 1000) % (at_owned)) = (at_owned) AND (((self_n) * 1000) // (at_owned)) % 2 = 1) THEN 1 ELSE 0 END) / 1000.0 END AS self_share,
  CAST(filed_elsewhere AS BIGINT) AS filed_elsewhere, top_other_station, CAST(top_other_violations AS BIGINT) AS top_other_violations
FROM j
