WITH readings AS (
    SELECT * FROM enrich_readings WHERE device_loc_typ = 'outside'
), pairs AS (
    SELECT p.*, kind, id, $km(p.lat, p.lon, s.lat, s.lon) AS distance
    FROM (SELECT DISTINCT local_date, lat, lon FROM readings) p
    JOIN reporting_stations s USING (local_date)
), nearest AS (
    SELECT local_date, lat, lon,
        first(id ORDER BY distance, id) FILTER (kind = 'wind') AS wban_number,
        first(id ORDER BY distance, id) FILTER (kind = 'monitor') AS site
    FROM pairs GROUP BY ALL
)
SELECT sensor_id, r.ts, r.local_date, r.lat, r.lon, um2_5, temperature, humidity,
    high_reading_flag, city, n.wban_number, call_sign,
    if(n.wban_number IS NULL, false, wind_data) AS wind_data, wind_direction, wind_speed,
    if(n.wban_number IS NULL, false, gusts) AS gusts, gust_speed,
    if(n.wban_number IS NULL, false, sys_maint_reqd) AS sys_maint_reqd, n.site, monitor_pm25, aqi
FROM readings r
LEFT JOIN nearest n USING (local_date, lat, lon)
LEFT JOIN daily_weather w ON w.wban_number = n.wban_number AND w.ts = r.ts
LEFT JOIN interpolate_monitors m ON m.site = n.site AND m.ts = r.ts
