-- The streamed quarantine equals the batch quarantine (its columns shown).
WITH f AS (
  SELECT id, created_datetime, validation_status,
    list_filter([
      CASE WHEN NOT coalesce(regexp_full_match(created_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?[+-]\d{2}(:\d{2})?')
                AND TRY_CAST(created_datetime AS TIMESTAMPTZ) IS NOT NULL, false) THEN 'bad_created_time' END,
      CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing_coordinates' END,
      CASE WHEN coalesce(latitude = 0 AND longitude = 0, false) THEN 'zero_coordinates' END,
      CASE WHEN validation_status IS NULL OR validation_status NOT IN ('approved', 'pending', 'rejected')
           THEN 'unknown_status' END], lambda x: x IS NOT NULL) AS reasons
  FROM violations
)
SELECT * FROM f WHERE len(reasons) > 0
