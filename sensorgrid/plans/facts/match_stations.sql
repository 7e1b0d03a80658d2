WITH readings AS (
    SELECT *, $local(ts)::DATE AS local_date FROM clean_readings
), pairs AS (
    SELECT p.*, kind, id, $km(p.lat, p.lon, s.lat, s.lon) AS distance
    FROM (SELECT DISTINCT local_date, lat, lon FROM readings) p
    JOIN reporting_stations s USING (local_date)
), nearest AS (
    SELECT local_date, lat, lon,
        min(distance) FILTER (kind = 'wind') AS station_km,
        min(distance) FILTER (kind = 'monitor') AS site_km,
        first(id ORDER BY distance, id) FILTER (kind = 'wind') AS wban_number,
        first(id ORDER BY distance, id) FILTER (kind = 'monitor') AS site
    FROM pairs GROUP BY ALL
)
SELECT r.* EXCLUDE (local_date), n.wban_number, station_km, wind_direction, wind_speed,
    sys_maint_reqd, n.site, site_km, monitor_pm25
FROM readings r
LEFT JOIN nearest n USING (local_date, lat, lon)
LEFT JOIN daily_weather w ON w.wban_number = n.wban_number AND w.ts = r.ts
LEFT JOIN interpolate_monitors m ON m.site = n.site AND m.ts = r.ts
