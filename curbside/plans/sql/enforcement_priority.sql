-- Station caseload profile, weighted priority score, rank and staffing.
WITH base AS (SELECT * FROM clean_violations WHERE police_station IS NOT NULL),
s AS (
  SELECT police_station, count(*) AS total_violations,
    count(*) FILTER (WHERE unactioned_violation) AS unactioned_count,
    round_even(avg(enforcement_lag_hours) * 10, 0) / 10 AS avg_lag_hours,
    count(DISTINCT created_by_id) AS unique_officers,
    count(DISTINCT junction_name) AS unique_junctions,
    ((((100 * count(*) FILTER (WHERE unactioned_violation)) * 10) // (count(*)) + CASE WHEN 2 * (((100 * count(*) FILTER (WHERE unactioned_violation)) * 10) % (count(*))) > (count(*)) OR (2 * (((100 * count(*) FILTER (WHERE unactioned_violation)) * 10) % (count(*))) = (count(*)) AND (((100 * count(*) FILTER (WHERE unactioned_violation)) * 10) // (count(*))) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) AS unactioned_pct,
    CASE WHEN count(DISTINCT created_by_id) > 0
         THEN ((((count(*)) * 10) // (count(DISTINCT created_by_id)) + CASE WHEN 2 * (((count(*)) * 10) % (count(DISTINCT created_by_id))) > (count(DISTINCT created_by_id)) OR (2 * (((count(*)) * 10) % (count(DISTINCT created_by_id))) = (count(DISTINCT created_by_id)) AND (((count(*)) * 10) // (count(DISTINCT created_by_id))) % 2 = 1) THEN 1 ELSE 0 END) / 10.0) END AS violations_per_officer,
    ((((count(*) FILTER (WHERE day_num IN (5, 6))) * 1000) // (count(*)) + CASE WHEN 2 * (((count(*) FILTER (WHERE day_num IN (5, 6))) * 1000) % (count(*))) > (count(*)) OR (2 * (((count(*) FILTER (WHERE day_num IN (5, 6))) * 1000) % (count(*))) = (count(*)) AND (((count(*) FILTER (WHERE day_num IN (5, 6))) * 1000) // (count(*))) % 2 = 1) THEN 1 ELSE 0 END) / 1000.0) AS weekend_ratio,
    ((((count(*) FILTER (WHERE hour IN (22, 23, 0, 1, 2, 3, 4, 5))) * 1000) // (count(*)) + CASE WHEN 2 * (((count(*) FILTER (WHERE hour IN (22, 23, 0, 1, 2, 3, 4, 5))) * 1000) % (count(*))) > (count(*)) OR (2 * (((count(*) FILTER (WHERE hour IN (22, 23, 0, 1, 2, 3, 4, 5))) * 1000) % (count(*))) = (count(*)) AND (((count(*) FILTER (WHERE hour IN (22, 23, 0, 1, 2, 3, 4, 5))) * 1000) // (count(*))) % 2 = 1) THEN 1 ELSE 0 END) / 1000.0) AS night_ratio
  FROM base GROUP BY police_station
), hr AS (SELECT police_station, first(v ORDER BY c DESC, v) AS v FROM (
    SELECT police_station, hour AS v, count(*) AS c FROM base WHERE hour IS NOT NULL GROUP BY 1, 2) GROUP BY 1
), dy AS (SELECT police_station, first(v ORDER BY c DESC, v) AS v FROM (
    SELECT police_station, day_of_week AS v, count(*) AS c FROM base WHERE day_of_week IS NOT NULL GROUP BY 1, 2) GROUP BY 1
), scored AS (
  SELECT s.*, hr.v AS peak_hour, dy.v AS peak_day,
    round_even((
      40.0 * CASE WHEN max(total_violations) OVER () > 0 THEN total_violations / max(total_violations) OVER () ELSE 0 END
    + 30.0 * CASE WHEN max(violations_per_officer) OVER () > 0 AND violations_per_officer IS NOT NULL
                  THEN violations_per_officer / max(violations_per_officer) OVER () ELSE 0 END
    + 20.0 * CASE WHEN max(unique_junctions) OVER () > 0 THEN unique_junctions / max(unique_junctions) OVER () ELSE 0 END
    + 10.0 * coalesce(weekend_ratio, 0)) * 10, 0) / 10 AS priority_score
  FROM s LEFT JOIN hr USING (police_station) LEFT JOIN dy USING (police_station)
)
SELECT police_station, total_violations, unactioned_count, avg_lag_hours, unique_officers, unique_junctions,
  peak_hour, peak_day, unactioned_pct, violations_per_officer, weekend_ratio, night_ratio, priority_score,
  CAST(row_number() OVER (ORDER BY priority_score DESC, police_station) AS INTEGER) AS priority_rank,
  CAST(least(10, ceil(violations_per_officer / 50)) AS INTEGER) AS recommended_officers
FROM scored
