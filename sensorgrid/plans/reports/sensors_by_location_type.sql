SELECT device_loc_typ, count(*) AS n_sensors, count(parent_id) AS n_second_units,
    count(DISTINCT (lat, lon)) FILTER ($position(lat, lon)) AS n_positions
FROM latest_records
GROUP BY device_loc_typ
