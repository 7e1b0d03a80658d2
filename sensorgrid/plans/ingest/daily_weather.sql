WITH reports AS (
    SELECT * FROM parse_weather_reports
    WHERE NOT (wind_data AND wind_speed IS NULL)
    QUALIFY row_number() OVER (PARTITION BY wban_number, ts ORDER BY line_id DESC) = 1
), stations AS (
    SELECT wban_number, lat, lon FROM load_station_catalog
    QUALIFY row_number() OVER (PARTITION BY wban_number ORDER BY end_date DESC, line_id) = 1
)
SELECT wban_number, ts, $local(ts)::DATE AS local_date, lat, lon, call_sign, report_modifier,
    wind_data, wind_direction, wind_speed, gusts, gust_speed, variable_winds, variable_wind_info,
    sys_maint_reqd
FROM reports JOIN stations USING (wban_number)
WHERE lat > 35 AND lat < 40 AND lon > -125 AND lon < -120
