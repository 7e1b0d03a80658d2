WITH span AS (
    SELECT timezone('America/Los_Angeles', min(day)::TIMESTAMP) AS opens,
        timezone('America/Los_Angeles', (max(day) + 1)::TIMESTAMP) AS closes
    FROM (SELECT $local(created_at)::DATE AS day FROM sensor_readings)
), hours AS (
    SELECT to_timestamp(unnest(range(epoch(opens)::BIGINT, epoch(closes)::BIGINT, 3600))) AS hour_ts
    FROM span
)
SELECT hour_ts, $local(hour_ts)::DATE AS local_date, hour($local(hour_ts))::INT AS local_hour,
    count(DISTINCT entry_id) AS n_entries, count(DISTINCT sensor_id) AS n_sensors
FROM hours LEFT JOIN sensor_readings ON $floor_time(created_at, 3600) = hour_ts
GROUP BY hour_ts
