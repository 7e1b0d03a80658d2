SELECT sensor_id, ts, local_date, um2_5, temperature, humidity, city, wban_number, wind_speed,
    site, monitor_pm25
FROM fuse_daily_facts
