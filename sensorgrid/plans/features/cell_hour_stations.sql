WITH wind AS (
    SELECT *, if(wind_direction = 'VRB', 0, coalesce(wind_speed, 0)) AS knots,
        radians(if(regexp_full_match(wind_direction, '\d+'), wind_direction::INT, 0)) AS angle
    FROM daily_weather
)
SELECT h.ts, x, y, monitor_pm25,
    round(knots * cos(angle), 9) AS wind_x, round(knots * sin(angle), 9) AS wind_y
FROM static_cell_features CROSS JOIN newest_day_hours h
LEFT JOIN interpolate_monitors m ON m.site = closest_site AND m.ts = h.ts
LEFT JOIN wind w ON w.wban_number = closest_station AND w.ts = h.ts
