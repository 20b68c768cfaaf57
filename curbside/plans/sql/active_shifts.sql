-- Forecast hours needing officers, in shift-planner order.
WITH s AS (
  SELECT *, CAST(least(6, ceil(predicted_violations / 20)) AS INTEGER) AS officers_needed
  FROM stand_in_forecast SEMI JOIN schedule_junctions USING (junction_name)
)
SELECT CAST(row_number() OVER (ORDER BY date, hour, officers_needed DESC, junction_name) AS INTEGER) AS seq, *
FROM s WHERE officers_needed >= 1
