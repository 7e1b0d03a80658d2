WITH probes AS (
    SELECT DISTINCT entry_id, lat, lon, $floor_time(created_at, 600) AS step
    FROM sensor_readings WHERE $position(lat, lon)
), latest AS (
    SELECT step, max(ts) AS report_ts
    FROM (SELECT DISTINCT step FROM probes)
    JOIN interpolate_monitors ON ts <= step AND $local(ts)::DATE = $local(step)::DATE
    GROUP BY step
)
SELECT entry_id, report_ts, site, $degrees(p.lat, p.lon, r.lat, r.lon) AS degree_distance,
    monitor_pm25, aqi
FROM probes p LEFT JOIN latest USING (step) LEFT JOIN interpolate_monitors r ON r.ts = report_ts
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY degree_distance, site) = 1
