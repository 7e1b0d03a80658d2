SELECT file_name, count(*) AS n_lines, count(*) - count(ts) AS n_rejected,
    count(*) FILTER (gusts) AS n_gusts, count(*) FILTER (variable_winds) AS n_variable,
    count(*) FILTER (NOT wind_data) AS n_no_wind, count(*) FILTER (sys_maint_reqd) AS n_maintenance,
    count(DISTINCT rec_length) AS n_lengths, min(rec_length) AS min_length,
    max(rec_length) AS max_length
FROM weather_lines LEFT JOIN parse_weather_reports USING (line_id, file_name)
GROUP BY file_name
