WITH reports AS (
    SELECT *, (variable_wind_info[1:3]::INT + variable_wind_info[5:7]::INT) // 2 AS midpoint
    FROM daily_weather
), commonest AS (
    SELECT midpoint AS usual FROM reports WHERE midpoint IS NOT NULL
    GROUP BY midpoint ORDER BY count(*) DESC, midpoint LIMIT 1
), ruled AS (
    SELECT *,
        CASE WHEN regexp_full_match(wind_direction, '\d+') THEN 'reported'
            WHEN wind_direction = 'VRB' AND midpoint IS NOT NULL THEN 'midpoint'
            WHEN wind_direction = 'VRB' AND usual IS NOT NULL THEN 'mode'
            ELSE 'mean' END AS method,
        CASE method WHEN 'reported' THEN try_cast(wind_direction AS INT)
            WHEN 'midpoint' THEN midpoint WHEN 'mode' THEN usual END AS known
    FROM reports LEFT JOIN commonest ON true
)
SELECT wban_number, ts, coalesce(known, floor(avg(known) OVER ()))::INT AS direction, method,
    coalesce(wind_speed, avg(wind_speed) OVER ()) AS wind_speed,
    coalesce(gust_speed, 0) AS gust_speed
FROM ruled
