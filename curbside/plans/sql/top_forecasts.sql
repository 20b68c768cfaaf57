-- Profile-forecast rows of the five busiest junctions.
SELECT * FROM stand_in_forecast SEMI JOIN schedule_junctions USING (junction_name)
