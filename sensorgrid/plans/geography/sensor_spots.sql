-- Every position from which each sensor has reported.
SELECT sensor_id, lat, lon, count(DISTINCT entry_id) AS n_entries
FROM sensor_readings
WHERE $position(lat, lon)
GROUP BY ALL
