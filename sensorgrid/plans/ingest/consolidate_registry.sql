SELECT min(record_id) AS record_id, sensor_id, parent_id, local_date, ts, sensor_name,
    device_loc_typ, lat, lon,
    CASE hidden WHEN 'true' THEN true WHEN 'false' THEN false END AS hidden,
    CASE a_h WHEN 'true' THEN true WHEN 'false' THEN false END AS a_h,
    high_reading_flag = 1 AS high_reading_flag, is_owner = 1 AS is_owner,
    primary_id, primary_read_key, secondary_id, secondary_read_key,
    sha256(to_json([primary_read_key, secondary_read_key])::VARCHAR) AS sensor_hash
FROM same_day_reports
WHERE $in_box(lat, lon)
GROUP BY ALL
