-- Located clean rows tagged exactly 'No Junction', one numbered point per row.
SELECT row_number() OVER () AS pid, id, latitude, longitude
FROM clean_violations
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND junction_name = 'No Junction'
