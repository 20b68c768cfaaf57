-- Hotspots with their road attributes.
SELECT * FROM enriched_hotspots
