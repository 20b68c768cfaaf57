-- The streamed daily counts equal the batch daily counts.
SELECT date, count(*) AS violations FROM clean_violations WHERE date IS NOT NULL GROUP BY date
