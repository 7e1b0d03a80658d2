SELECT sensor_id, ts, count(*) AS n_records, arg_min(lat, record_id) AS lat,
    arg_min(lon, record_id) AS lon, count(*) FILTER (high_reading_flag = 1) > 0 AS high_reading_flag,
    count(*) FILTER (a_h = 'true') > 0 AS a_h
FROM same_day_reports
WHERE $in_box(lat, lon)
GROUP BY sensor_id, ts
