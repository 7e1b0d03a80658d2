SELECT (row_number() OVER (ORDER BY km DESC, x, y))::INT AS gap_rank, x, y, sensor_id, km,
    abs(c.lat - s.lat) AS lat_offset, abs(c.lon - s.lon) AS lon_offset
FROM nearest_sensors_per_cell
JOIN land_cells c USING (x, y)
JOIN latest_records s USING (sensor_id)
WHERE nn_rank = 1
QUALIFY gap_rank <= 6
