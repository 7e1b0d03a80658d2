SELECT DISTINCT ON (entry_id) entry_id, sensor_id, $floor_time(created_at, 600) AS ts, lat, lon,
    floor(6378137 * (radians(lon) - radians(-122.683496)) / 500)::INT AS x,
    floor(6378137 * (asinh(tan(radians(lat))) - asinh(tan(radians(37.2781261)))) / 500)::INT AS y,
    um2_5, $finite(temperature) AS temperature, $finite(humidity) AS humidity
FROM sensor_readings
WHERE device_loc_typ = 'outside' AND isfinite(um2_5) AND coalesce(high_reading_flag, 0) <> 1
    AND $in_box(lat, lon)
