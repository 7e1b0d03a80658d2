WITH asked AS (SELECT DISTINCT $local(requested_at)::DATE AS as_of FROM map_requests)
SELECT as_of, sensor_id, local_date AS registry_date, sensor_name, lat, lon
FROM asked JOIN daily_sensors ON local_date <= as_of
QUALIFY local_date = max(local_date) OVER (PARTITION BY as_of)
