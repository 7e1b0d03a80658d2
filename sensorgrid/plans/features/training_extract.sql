WITH matched AS (
    SELECT *, if(wind_direction = 'VRB', 0, coalesce(wind_speed, 0)) AS knots,
        radians(if(regexp_full_match(wind_direction, '\d+'), wind_direction::INT, 0)) AS angle
    FROM match_stations
)
SELECT entry_id, sensor_id, ts, strftime($local(ts), '%Y%m') AS local_month, lat, lon, x, y,
    um2_5, temperature, humidity, monitor_pm25,
    round(knots * cos(angle), 9) AS wind_x, round(knots * sin(angle), 9) AS wind_y
FROM matched
WHERE sys_maint_reqd IS NOT TRUE AND temperature > -20 AND temperature < 120 AND humidity < 100
    AND um2_5 < 200
