WITH frozen AS (
    SELECT * FROM daily_sensors QUALIFY local_date = min(local_date) OVER ()
), readings AS (
    SELECT sensor_id, r.ts, $local(r.ts)::DATE AS local_date, um2_5, device_loc_typ, lat, lon,
        NULL::BOOLEAN AS high_reading_flag, city
    FROM ingest_feeds r LEFT JOIN frozen USING (sensor_id) LEFT JOIN address_book USING (lat, lon)
    WHERE $local(r.ts)::DATE < (SELECT min(local_date) FROM frozen)
), pairs AS (
    SELECT p.*, kind, id, $degrees(p.lat, p.lon, s.lat, s.lon) AS distance
    FROM (SELECT DISTINCT local_date, lat, lon FROM readings) p
    JOIN reporting_stations s USING (local_date)
), nearest AS (
    SELECT local_date, lat, lon,
        first(id ORDER BY distance, id) FILTER (kind = 'wind') AS wban_number,
        first(id ORDER BY distance, id) FILTER (kind = 'monitor') AS site
    FROM pairs GROUP BY ALL
)
SELECT r.*, n.wban_number, wind_direction, wind_speed, n.site, monitor_pm25
FROM readings r
LEFT JOIN nearest n USING (local_date, lat, lon)
LEFT JOIN daily_weather w ON w.wban_number = n.wban_number AND w.ts = r.ts
LEFT JOIN interpolate_monitors m ON m.site = n.site AND m.ts = r.ts
