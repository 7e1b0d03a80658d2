-- Each sensor's newest record.
SELECT * FROM sensor_snapshots
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY record_id DESC) = 1
