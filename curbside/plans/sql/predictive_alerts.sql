-- Profile-forecast hours above their junction's median hourly load (else the ten highest).
WITH t AS (
  SELECT junction_name, quantile_cont(n, 0.5) AS thr FROM (
    SELECT junction_name, hour, count(*) AS n FROM clean_violations
    WHERE junction_name IS NOT NULL AND hour IS NOT NULL GROUP BY 1, 2) GROUP BY 1
), f AS (
  SELECT p.*, coalesce(t.thr, 0) AS thr FROM stand_in_forecast p LEFT JOIN t USING (junction_name)
), passed AS (SELECT * FROM f WHERE predicted_violations > thr),
chosen AS (
  SELECT * FROM passed
  UNION ALL
  SELECT * FROM (SELECT * FROM f ORDER BY predicted_violations DESC, junction_name, date, hour LIMIT 10)
  WHERE (SELECT count(*) FROM passed) = 0
)
SELECT junction_name, date, day_name, hour, predicted_violations,
  CAST(least(6, ceil(predicted_violations / 20)) AS INTEGER) AS recommended_officers,
  CASE WHEN predicted_violations > 0 AND predicted_violations <= 50 THEN 'Watch'
       WHEN predicted_violations > 50 AND predicted_violations <= 100 THEN 'Warning'
       WHEN predicted_violations > 100 AND predicted_violations <= 10000 THEN 'Critical' END AS severity
FROM chosen
