SELECT DISTINCT 'archive' AS source, entry_id, sensor_id, created_at AS ts,
    $finite(lat) AS lat, $finite(lon) AS lon, NULL::DOUBLE AS um0_3, $finite(um1_0) AS um1_0,
    $finite(um2_5) AS um2_5, $finite(um10_0) AS um10_0, $finite(pm2_5_atm) AS pm2_5_atm,
    NULL::DOUBLE AS uptime, $finite(rssi) AS rssi, $finite(temperature) AS temperature,
    $finite(humidity) AS humidity
FROM sensor_readings
UNION ALL
SELECT 'live', NULL, sensor_id, ts, NULL, NULL, um0_3, um1_0, um2_5, um10_0, pm2_5_atm, uptime,
    rssi, temperature, humidity
FROM ingest_feeds
