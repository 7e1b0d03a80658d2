WITH texts AS (
    SELECT COLUMNS(['a_h', 'device_loc_typ', 'high_reading_flag', 'hidden', 'sensor_id',
        'sensor_name', 'parent_id', 'primary_id', 'secondary_id', 'sensor_type', 'is_owner'])::VARCHAR
    FROM sensor_snapshots
), counts AS (
    SELECT column_name, v, count(v) AS times
    FROM texts UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, sum(times)::BIGINT AS n, count(v) AS n_distinct,
    first(v ORDER BY times DESC, v) AS top_value, max(times) AS top_count
FROM counts
GROUP BY column_name
