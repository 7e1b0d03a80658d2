WITH counted(audit, has_null, times) AS (
    SELECT 'reading_entry', entry_id IS NULL, count(*) FROM sensor_readings GROUP BY entry_id
    UNION ALL
    SELECT 'reading_time', sensor_id IS NULL OR created_at IS NULL, count(*)
    FROM sensor_readings GROUP BY sensor_id, created_at
    UNION ALL
    SELECT 'poll_sensor', file_name IS NULL OR sensor_id IS NULL, count(*)
    FROM sensor_snapshots GROUP BY file_name, sensor_id
    UNION ALL
    SELECT 'monitor_hour', site_name IS NULL OR pollutant IS NULL OR utc IS NULL, count(*)
    FROM monitor_records GROUP BY site_name, pollutant, utc
    UNION ALL
    SELECT 'address_position', lat IS NULL OR lon IS NULL, count(*) FROM addresses GROUP BY lat, lon
    UNION ALL
    SELECT 'station_number', wban_number IS NULL, count(*)
    FROM load_station_catalog GROUP BY wban_number
)
SELECT audit, sum(times)::BIGINT AS n_rows, sum(if(has_null, times, 0))::BIGINT AS n_null_key,
    count(*) FILTER (NOT has_null) AS n_keys,
    count(*) FILTER (NOT has_null AND times > 1) AS n_repeated_keys,
    max(if(has_null, 0, times)) AS max_rows_per_key
FROM counted
GROUP BY audit
