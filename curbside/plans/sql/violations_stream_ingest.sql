-- The streamed clean table equals the batch clean table (its columns shown).
SELECT id, created_datetime, junction_name, police_station, hour, date, violation_severity_score, unactioned_violation
FROM clean_violations
