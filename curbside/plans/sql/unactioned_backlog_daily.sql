-- Daily created and unactioned counts with the running unactioned backlog.
WITH d AS (
  SELECT date, count(*) AS created, count(*) FILTER (WHERE unactioned_violation) AS unactioned
  FROM clean_violations WHERE date IS NOT NULL GROUP BY 1
)
SELECT date, created, unactioned, sum(unactioned) OVER (ORDER BY date) AS backlog FROM d
