SELECT column_name, count(v) AS n, count(*) - count(v) AS n_missing, avg(v) AS mean,
    stddev_samp(v) AS stddev, min(v) AS min_value, quantile_cont(v, 0.25) AS p25,
    quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM ingest_snapshots
UNPIVOT INCLUDE NULLS (v FOR column_name IN (pm2_5_value, temp_f, humidity, pressure))
GROUP BY column_name
