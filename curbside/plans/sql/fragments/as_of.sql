-- The latest clean date.
SELECT max(date) AS as_of FROM clean_violations
