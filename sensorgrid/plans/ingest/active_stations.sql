SELECT wban_number, descriptor, lat, lon, end_date
FROM load_station_catalog
WHERE $on_box(lat, lon) AND year(end_date) IN (2019, 2020)
QUALIFY row_number() OVER (PARTITION BY wban_number ORDER BY line_id) = 1
