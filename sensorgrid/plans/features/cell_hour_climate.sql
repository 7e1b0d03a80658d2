WITH offers AS (
    SELECT ts, n.x, n.y, sensor_id, nn_rank, humidity, temperature
    FROM nearest_sensors_per_cell n
    JOIN scoring_readings USING (sensor_id)
    JOIN newest_day_hours USING (ts)
    QUALIFY row_number() OVER (PARTITION BY ts, n.x, n.y ORDER BY nn_rank, entry_id DESC) = 1
)
SELECT ts, x, y, sensor_id, nn_rank, humidity, temperature
FROM land_cells CROSS JOIN newest_day_hours LEFT JOIN offers USING (ts, x, y)
