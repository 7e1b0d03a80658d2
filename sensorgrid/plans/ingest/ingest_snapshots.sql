WITH spelled AS (
    SELECT *, replace(replace(stats, '''', '"'), 'None', 'null') AS document FROM timed_snapshots
), members AS (
    SELECT *, json_extract_string(CASE WHEN json_valid(document) THEN document END,
        ['v1', 'v2', 'v3', 'v4', 'v5', 'v6', 'lastModified', 'timeSinceModified']) AS m
    FROM spelled
)
SELECT record_id, sensor_id, poll_ts, last_seen, lat, lon,
    $number(pm2_5_value) AS pm2_5_value, $number(temp_f) AS temp_f,
    $number(humidity) AS humidity, $number(pressure) AS pressure,
    $number(m[1]) AS avg_10m, $number(m[2]) AS avg_30m, $number(m[3]) AS avg_1h,
    $number(m[4]) AS avg_6h, $number(m[5]) AS avg_24h, $number(m[6]) AS avg_1wk,
    try_cast(m[7] AS BIGINT) AS last_modified_ms, try_cast(m[8] AS BIGINT) AS since_modified_ms
FROM members
