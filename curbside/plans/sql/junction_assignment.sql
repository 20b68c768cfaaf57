-- Junction of every located record: the recorded one if its median site is near or unknown, else the nearest near site.
WITH located AS (
  SELECT row_number() OVER () AS r, id, latitude, longitude,
    CASE WHEN lower(regexp_replace(junction_name, '^\s+|\s+$', '', 'g')) NOT IN ('', 'no junction', 'unknown')
         THEN lower(regexp_replace(junction_name, '^\s+|\s+$', '', 'g')) END AS recorded
  FROM clean_violations WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), sites AS (
  SELECT recorded AS site, median(latitude) AS la, median(longitude) AS lo
  FROM located WHERE recorded IS NOT NULL GROUP BY 1 HAVING count(*) >= 10
), measured AS (
  SELECT r, site, 12742000 * asin(sqrt(least(1, pow(sin(radians(la - latitude) / 2), 2)
      + cos(radians(latitude)) * cos(radians(la)) * pow(sin(radians(lo - longitude) / 2), 2)))) AS m
  FROM located, sites
), nearest AS (
  SELECT r, arg_min(site, (m, site)) AS site, min(m) AS m FROM measured WHERE m <= 500 GROUP BY r
), placed AS (
  SELECT l.id, l.recorded, own.site IS NULL OR own.m <= 500 AS fits, own.m AS own_m, n.site, n.m
  FROM located l LEFT JOIN measured own ON own.r = l.r AND own.site = l.recorded LEFT JOIN nearest n ON n.r = l.r
), assigned AS (
  SELECT id, recorded, CASE WHEN recorded IS NOT NULL AND fits THEN recorded ELSE site END AS assigned,
    round(CASE WHEN recorded IS NOT NULL AND fits THEN own_m ELSE m END, 1) AS distance_m
  FROM placed
)
SELECT *, CASE WHEN assigned IS NULL THEN 'unplaced' WHEN recorded IS NULL THEN 'recovered'
               WHEN assigned = recorded THEN 'kept' ELSE 'moved' END AS outcome
FROM assigned
