-- Occurrences and containing rows of each normalised violation label, with its weight.
WITH e AS (
  SELECT row_number() OVER () AS r, unnest(violation_list) AS raw FROM clean_violations
), n AS (
  SELECT r, upper(trim(raw, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30)
                       || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193)
                       || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199)
                       || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239)
                       || chr(8287) || chr(12288))) AS label FROM e
)
SELECT label, count(*) AS occurrences, count(DISTINCT r) AS rows,
  CASE label WHEN 'PARKING NEAR ROAD CROSSING' THEN 2.0 WHEN 'PARKING AT CORNER' THEN 1.8
    WHEN 'FOOTPATH PARKING' THEN 1.5 WHEN 'DOUBLE PARKING' THEN 1.5 WHEN 'WRONG PARKING' THEN 1.2 ELSE 1.0 END AS weight
FROM n GROUP BY label
