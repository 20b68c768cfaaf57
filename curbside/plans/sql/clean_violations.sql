-- Approved violations with parsed times, calendar fields, the parsed violation
-- list and its severity score (DuckDB dialect).
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(created_datetime,
           '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?[+-]\d{2}(:\d{2})?')
         THEN timezone('UTC', TRY_CAST(created_datetime AS TIMESTAMPTZ)) END AS ts,
    CASE WHEN regexp_full_match(closed_date,
           '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?[+-]\d{2}(:\d{2})?')
         THEN timezone('UTC', TRY_CAST(closed_date AS TIMESTAMPTZ)) END AS act,
    CASE WHEN violation_type IS NOT NULL AND (
           regexp_full_match(violation_type,
             '[\s\x1c-\x1f]*\[[\s\x1c-\x1f]*(?:(?:"(?:[^"\\\r\n]|\\.)*"|''(?:[^''\\\r\n]|\\.)*'')[\s\x1c-\x1f]*(?:,[\s\x1c-\x1f]*(?:"(?:[^"\\\r\n]|\\.)*"|''(?:[^''\\\r\n]|\\.)*'')[\s\x1c-\x1f]*)*,?[\s\x1c-\x1f]*)?\][\s\x1c-\x1f]*')
           OR regexp_full_match(violation_type,
             '[\s\x1c-\x1f]*(?:"(?:[^"\\\r\n]|\\.)*"|''(?:[^''\\\r\n]|\\.)*'')[\s\x1c-\x1f]*'))
         THEN list_transform(
                regexp_extract_all(violation_type, '"(?:[^"\\\r\n]|\\.)*"|''(?:[^''\\\r\n]|\\.)*'''),
                lambda t: regexp_replace(t[2:-2], '\\(.)', '\1', 'g'))
         ELSE CAST([] AS VARCHAR[]) END AS vl
  FROM violations
  WHERE validation_status = 'approved'
)
SELECT id, latitude, longitude, location, vehicle_number, vehicle_type, violation_type,
  ts AS created_datetime, validation_status, junction_name, police_station, created_by_id,
  closed_date, center_count,
  act AS action_taken_timestamp,
  (epoch_us(act) - epoch_us(ts)) / 3.6e9 AS enforcement_lag_hours,
  act IS NULL AS unactioned_violation,
  CAST(hour(ts) AS INTEGER) AS hour,
  dayname(ts) AS day_of_week,
  CAST(isodow(ts) - 1 AS INTEGER) AS day_num,
  CAST(coalesce(weekofyear(ts), 0) AS INTEGER) AS week,
  CAST(month(ts) AS INTEGER) AS month,
  CAST(ts AS DATE) AS date,
  vl AS violation_list,
  coalesce(vl[1], 'UNKNOWN') AS primary_violation,
  CAST(len(vl) AS INTEGER) AS violation_count_multi,
  CASE WHEN len(vl) = 0 THEN 1.0 ELSE list_sum(list_transform(vl, lambda x:
    CASE upper(trim(x, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30)
                       || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193)
                       || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199)
                       || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239)
                       || chr(8287) || chr(12288)))
      WHEN 'PARKING NEAR ROAD CROSSING' THEN 2.0
      WHEN 'PARKING AT CORNER' THEN 1.8
      WHEN 'FOOTPATH PARKING' THEN 1.5
      WHEN 'DOUBLE PARKING' THEN 1.5
      WHEN 'WRONG PARKING' THEN 1.2
      ELSE 1.0 END)) END AS violation_severity_score
FROM parsed
