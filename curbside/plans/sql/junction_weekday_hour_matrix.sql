-- Counts per junction, weekday and hour with the share of the junction's total.
SELECT junction_name, day_num, hour, count(*) AS violations,
  count(*) / sum(count(*)) OVER (PARTITION BY junction_name) AS share
FROM clean_violations WHERE junction_name IS NOT NULL AND created_datetime IS NOT NULL GROUP BY 1, 2, 3
