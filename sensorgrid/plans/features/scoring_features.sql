WITH filled AS (
    SELECT ts, x, y,
        coalesce(monitor_pm25, avg(monitor_pm25) OVER moment) AS monitor_pm25,
        coalesce(humidity, avg(humidity) OVER moment) AS humidity,
        coalesce(temperature, avg(temperature) OVER moment) AS temperature,
        coalesce(wind_x, avg(coalesce(wind_x, 0)) OVER moment) AS wind_x,
        coalesce(wind_y, avg(coalesce(wind_y, 0)) OVER moment) AS wind_y
    FROM cell_hour_stations JOIN cell_hour_climate USING (ts, x, y)
    WINDOW moment AS (PARTITION BY ts)
)
SELECT complete.*, ndvi, elevation, coalesce(COLUMNS('^neighbor_\d+$'), 0) AS '\0'
FROM (SELECT * FROM filled WHERE COLUMNS(*) IS NOT NULL) complete
JOIN static_cell_features USING (x, y)
LEFT JOIN neighbor_vectors USING (ts, x, y)
