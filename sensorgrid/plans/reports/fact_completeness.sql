SELECT local_date, column_name, count(*) AS n_rows, count(*) - count(v) AS n_null,
    n_null / n_rows AS null_share
FROM (SELECT local_date, COLUMNS(* EXCLUDE (local_date))::VARCHAR FROM fuse_daily_facts)
UNPIVOT INCLUDE NULLS (v FOR column_name IN (um2_5, temperature, humidity, high_reading_flag, city,
    wind_direction, wind_speed, gust_speed, monitor_pm25, aqi))
GROUP BY local_date, column_name
