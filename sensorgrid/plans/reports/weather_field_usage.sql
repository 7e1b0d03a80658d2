WITH fields AS (
    SELECT num_fields, name, count(*) AS n_lines, count(v) > 0 AS used
    FROM (SELECT num_fields, COLUMNS(* EXCLUDE (num_fields))::VARCHAR FROM parse_weather_reports)
    UNPIVOT INCLUDE NULLS (
        v FOR name IN (gust_speed, report_modifier, variable_wind_info, wind_direction, wind_speed))
    GROUP BY ALL
)
SELECT num_fields, n_lines,
    coalesce(string_agg(name, ',' ORDER BY name) FILTER (NOT used), '') AS empty_columns,
    coalesce(string_agg(name, ',' ORDER BY name) FILTER (used), '') AS used_columns
FROM fields
GROUP BY ALL
