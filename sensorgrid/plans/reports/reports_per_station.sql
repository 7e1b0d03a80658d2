WITH stations AS (
    SELECT wban_number, lat, lon FROM load_station_catalog
    QUALIFY row_number() OVER (PARTITION BY wban_number ORDER BY end_date DESC, line_id) = 1
)
SELECT wban_number, count(*) AS n_reports, min(ts) AS first_ts, max(ts) AS last_ts, lat, lon,
    CASE WHEN lat IS NULL THEN 'not in catalogue'
        WHEN lat > 35 AND lat < 40 AND lon > -125 AND lon < -120 THEN 'used'
        ELSE 'outside region' END AS status
FROM parse_weather_reports LEFT JOIN stations USING (wban_number)
GROUP BY wban_number, lat, lon
