SELECT entry_id, sensor_id, ts, um2_5
FROM clean_readings
ORDER BY md5('55:' || entry_id), entry_id
LIMIT 100000
