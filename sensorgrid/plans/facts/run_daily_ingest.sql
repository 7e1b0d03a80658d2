SELECT sensor_id, ts, local_date, f.lat, f.lon, f.um2_5, f.wind_speed, f.monitor_pm25,
    a.city, a.county, a.zipcode, local_month
FROM fuse_daily_facts f
LEFT JOIN curate_monthly_facts USING (sensor_id, ts)
LEFT JOIN refresh_addresses a ON a.lat = round(f.lat, 6) AND a.lon = round(f.lon, 6)
