SELECT regexp_replace(lower(site_name), '[ -]+', '_', 'g') AS site, pollutant,
    $floor_time(utc, 3600) AS ts, strftime($local(ts), '%Y%m') AS local_month,
    record_id, lat, lon,
    nullif($finite(concentration), -999) AS concentration,
    nullif($finite(raw_concentration), -999) AS raw_concentration,
    nullif($finite(aqi), -999) AS aqi, nullif(category, -999) AS category,
    unit, agency_name, full_aqs_code, intl_aqs_code
FROM monitor_records
WHERE $position(lat, lon) AND site_name IS NOT NULL AND pollutant IS NOT NULL AND utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site, pollutant, ts ORDER BY record_id) = 1
