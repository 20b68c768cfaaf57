-- Violations and unactioned share per station and hour.
SELECT police_station, hour, count(*) AS violations, count(*) FILTER (WHERE unactioned_violation) AS unactioned,
  ((((100 * count(*) FILTER (WHERE unactioned_violation)) * 10) // (count(*)) + CASE WHEN 2 * (((100 * count(*) FILTER (WHERE unactioned_violation)) * 10) % (count(*))) > (count(*)) OR (2 * (((100 * count(*) FILTER (WHERE unactioned_violation)) * 10) % (count(*))) = (count(*)) AND (((100 * count(*) FILTER (WHERE unactioned_violation)) * 10) // (count(*))) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) AS unactioned_pct
FROM clean_violations WHERE police_station IS NOT NULL AND hour IS NOT NULL GROUP BY 1, 2
