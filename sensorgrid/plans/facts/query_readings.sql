SELECT entry_id, sensor_id, created_at, $local(created_at)::DATE AS local_date,
    hour($local(created_at))::INT AS local_hour, lat, lon, $finite(um2_5) AS um2_5,
    $finite(temperature) AS temperature, $finite(humidity) AS humidity
FROM sensor_readings
WHERE device_loc_typ = 'outside'
    AND lat > 37.701933 AND lat < 38.008050 AND lon > -122.536985 AND lon < -122.186437
    AND local_date BETWEEN DATE '2019-10-30' AND DATE '2019-11-03' AND local_hour BETWEEN 6 AND 18
