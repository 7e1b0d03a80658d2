WITH readings AS (
    SELECT sensor_id, ts, $local(ts)::DATE AS local_date, um2_5, temperature, humidity
    FROM ingest_feeds
), flags AS (
    SELECT sensor_id, ts, bool_or(high_reading_flag) AS high_reading_flag, bool_or(a_h) AS a_h,
        bool_or(hidden) AS hidden
    FROM consolidate_registry GROUP BY ALL
)
SELECT r.*, sensor_name, parent_id, device_loc_typ, s.lat, s.lon,
    f.high_reading_flag, f.a_h, f.hidden, city, county, zipcode
FROM readings r
LEFT JOIN daily_sensors s ON s.sensor_id = r.sensor_id AND s.local_date = r.local_date
LEFT JOIN flags f ON f.sensor_id = r.sensor_id AND f.ts = r.ts
LEFT JOIN address_book a ON a.lat = s.lat AND a.lon = s.lon
