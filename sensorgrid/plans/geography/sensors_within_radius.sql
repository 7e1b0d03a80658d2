WITH pairs AS MATERIALIZED (
    SELECT x, y, sensor_id, $km(c.lat, c.lon, s.lat, s.lon) AS km
    FROM land_cells c JOIN latest_records s ON $position(s.lat, s.lon)
)
SELECT * FROM pairs WHERE km <= 1
