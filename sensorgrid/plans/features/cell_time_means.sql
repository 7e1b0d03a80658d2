SELECT ts, x, y, avg(um2_5) AS mean_um2_5, count(*) AS n_entries,
    count(DISTINCT sensor_id) AS n_sensors
FROM clean_readings
GROUP BY ALL
