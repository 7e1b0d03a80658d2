-- The wind stations and monitor sites that reported on each local date.
SELECT 'wind' AS kind, wban_number AS id, local_date, lat, lon FROM daily_weather
UNION
SELECT 'monitor', site, $local(ts)::DATE, lat, lon FROM interpolate_monitors
