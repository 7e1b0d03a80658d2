SELECT DISTINCT sensor_id, last_seen, lat, lon, device_loc_typ, high_reading_flag, a_h, hidden
FROM same_day_reports
