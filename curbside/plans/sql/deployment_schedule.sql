-- Officers per profile-forecast hour at the five busiest junctions.
SELECT *, CAST(least(6, ceil(predicted_violations / 20)) AS INTEGER) AS officers_needed
FROM stand_in_forecast SEMI JOIN schedule_junctions USING (junction_name)
