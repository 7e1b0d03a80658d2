WITH facts AS (
    SELECT *, $local(ts) AS wall,
        CASE WHEN regexp_full_match(wind_direction, '\d+') THEN wind_direction::INT END AS bearing
    FROM fuse_daily_facts
    WHERE um2_5 IS NOT NULL AND sys_maint_reqd IS NOT TRUE AND high_reading_flag IS NOT TRUE
)
SELECT sensor_id, ts, strftime(wall, '%Y%m') AS local_month, um2_5, wind_direction, wind_speed,
    monitor_pm25, dayofweek(wall)::INT AS wkday,
    if(wkday IN (0, 6), 'Weekend', 'Weekday') AS daytype,
    CASE WHEN hour(wall) < 6 THEN 'night' WHEN hour(wall) < 12 THEN 'morning'
        WHEN hour(wall) < 18 THEN 'afternoon' ELSE 'evening' END AS timeofday,
    CASE WHEN bearing IS NULL THEN 'Missing' WHEN wind_speed = 0 THEN 'No wind'
        WHEN bearing >= 346 OR bearing <= 15 THEN 'North'
        WHEN bearing BETWEEN 76 AND 105 THEN 'East'
        WHEN bearing BETWEEN 166 AND 195 THEN 'South'
        WHEN bearing BETWEEN 256 AND 285 THEN 'West' ELSE 'ERROR' END AS wind_compass
FROM facts
