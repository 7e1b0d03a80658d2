SELECT record_id, sensor_id, poll_ts, last_seen, pm2_5_value, avg_10m, since_modified_ms
FROM ingest_snapshots
