WITH sensors AS (
    SELECT lat, lon, min(sensor_id) AS sensor_id
    FROM latest_records WHERE $on_box(lat, lon) GROUP BY ALL
), pairs AS (
    SELECT x, y, sensor_id, $km(c.lat, c.lon, s.lat, s.lon) AS km FROM land_cells c, sensors s
)
SELECT x, y, (row_number() OVER (PARTITION BY x, y ORDER BY km, sensor_id))::INT AS nn_rank,
    sensor_id, km
FROM pairs
QUALIFY nn_rank <= 5
