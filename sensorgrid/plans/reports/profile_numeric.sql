WITH measures AS (
    SELECT column_name, $finite(raw) AS v
    FROM sensor_readings UNPIVOT INCLUDE NULLS (
        raw FOR column_name IN (um1_0, um2_5, um10_0, pm2_5_atm, rssi, temperature, humidity))
)
SELECT column_name, count(v) AS n, count(*) - count(v) AS n_missing, avg(v) AS mean,
    stddev_samp(v) AS stddev, min(v) AS min_value, quantile_cont(v, 0.25) AS p25,
    quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM measures
GROUP BY column_name
