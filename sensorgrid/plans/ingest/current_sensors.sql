SELECT sensor_id, parent_id, sensor_name, device_loc_typ, lat, lon, country, state, city, zipcode
FROM latest_records LEFT JOIN address_book USING (lat, lon)
