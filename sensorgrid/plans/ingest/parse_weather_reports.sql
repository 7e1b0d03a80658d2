WITH split AS (
    SELECT line_id, file_name, regexp_extract_all(raw_line, '[^\s\v]+') AS t FROM weather_lines
), parts AS (
    SELECT *, regexp_extract(t[2], '(\d{15})\d\d/\d\d/\d\d$', 1) AS header,
        try_strptime(header[1:12], '%Y%m%d%H%M') AS clock,
        CASE WHEN NOT regexp_matches(t[7], 'KT|SM') THEN t[7] END AS report_modifier,
        if(report_modifier IS NULL, 7, 8) AS wind_at,
        CASE WHEN contains(t[wind_at], 'KT') THEN t[wind_at] END AS wind,
        CASE WHEN wind IS NOT NULL AND regexp_full_match(t[wind_at + 1], '\d{3}V\d{3}')
            THEN t[wind_at + 1] END AS variable_wind_info
    FROM split
    WHERE len(t) >= 6 AND regexp_full_match(t[1], '\d{5}.+')
)
SELECT line_id, file_name, t[1][1:5] AS wban_number, t[1][6:] AS call_sign,
    timezone('UTC', clock + INTERVAL 8 HOUR) AS ts, header[13:15]::INT AS rec_length,
    report_modifier, wind IS NOT NULL AS wind_data, wind[1:3] AS wind_direction,
    CASE WHEN regexp_full_match(wind[4:5], '\d\d') THEN wind[4:5]::DOUBLE END AS wind_speed,
    coalesce(wind[6] = 'G', false) AS gusts,
    CASE WHEN regexp_full_match(wind[6:8], 'G\d\d') THEN wind[7:8]::DOUBLE END AS gust_speed,
    coalesce(variable_wind_info IS NOT NULL OR wind[1:3] = 'VRB', false) AS variable_winds,
    variable_wind_info, t[-1] = '$' AS sys_maint_reqd, len(t)::INT AS num_fields
FROM parts
WHERE clock IS NOT NULL
