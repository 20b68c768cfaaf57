-- Defect counts over all raw rows.
WITH f AS (
  SELECT *,
    NOT coalesce(regexp_full_match(created_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?[+-]\d{2}(:\d{2})?')
      AND TRY_CAST(created_datetime AS TIMESTAMPTZ) IS NOT NULL, false) AS bad_created,
    closed_date IS NOT NULL AND NOT coalesce(regexp_full_match(closed_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?[+-]\d{2}(:\d{2})?')
      AND TRY_CAST(closed_date AS TIMESTAMPTZ) IS NOT NULL, false) AS bad_closed,
    latitude IS NULL OR longitude IS NULL AS missing_xy,
    coalesce(latitude = 0 AND longitude = 0, false) AS zero_xy,
    NOT coalesce(
      regexp_full_match(violation_type,
        '[\s\x1c-\x1f]*\[[\s\x1c-\x1f]*(?:(?:"(?:[^"\\\r\n]|\\.)*"|''(?:[^''\\\r\n]|\\.)*'')[\s\x1c-\x1f]*(?:,[\s\x1c-\x1f]*(?:"(?:[^"\\\r\n]|\\.)*"|''(?:[^''\\\r\n]|\\.)*'')[\s\x1c-\x1f]*)*,?[\s\x1c-\x1f]*)?\][\s\x1c-\x1f]*')
        AND len(regexp_extract_all(violation_type, '"(?:[^"\\\r\n]|\\.)*"|''(?:[^''\\\r\n]|\\.)*''')) > 0
      OR regexp_full_match(violation_type, '[\s\x1c-\x1f]*(?:"(?:[^"\\\r\n]|\\.)*"|''(?:[^''\\\r\n]|\\.)*'')[\s\x1c-\x1f]*'),
      false) AS empty_list,
    validation_status IS NULL OR validation_status NOT IN ('approved', 'pending', 'rejected') AS unknown_status
  FROM violations
), versions AS (
  SELECT id, count(*) AS n FROM (SELECT DISTINCT * FROM violations) GROUP BY id
)
SELECT * FROM (VALUES
  ('bad_created_time', (SELECT count(*) FILTER (WHERE bad_created) FROM f)),
  ('bad_closed_date', (SELECT count(*) FILTER (WHERE bad_closed) FROM f)),
  ('missing_coordinates', (SELECT count(*) FILTER (WHERE missing_xy) FROM f)),
  ('zero_coordinates', (SELECT count(*) FILTER (WHERE zero_xy) FROM f)),
  ('empty_violation_list', (SELECT count(*) FILTER (WHERE empty_list) FROM f)),
  ('unknown_status', (SELECT count(*) FILTER (WHERE unknown_status) FROM f)),
  ('repeated_row', (SELECT count(*) FROM violations) - (SELECT count(*) FROM (SELECT DISTINCT * FROM violations))),
  ('conflicting_id', (SELECT count(*) FROM versions WHERE n >= 2))
) AS t(issue, rows)
