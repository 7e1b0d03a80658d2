-- Each sensor's first registry row of each day.
SELECT * FROM consolidate_registry
QUALIFY row_number() OVER (PARTITION BY sensor_id, local_date ORDER BY record_id) = 1
