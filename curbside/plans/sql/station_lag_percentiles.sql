-- Exact median and 90th percentile of enforcement lag per station.
SELECT police_station, count(*) AS actioned, quantile_cont(enforcement_lag_hours, 0.5) AS lag_p50,
  quantile_cont(enforcement_lag_hours, 0.9) AS lag_p90, avg(enforcement_lag_hours) AS lag_mean
FROM clean_violations WHERE police_station IS NOT NULL AND enforcement_lag_hours IS NOT NULL GROUP BY 1
