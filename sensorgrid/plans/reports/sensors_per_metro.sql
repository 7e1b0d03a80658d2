WITH areas AS (
    SELECT zipcode, metro_name,
        try_cast(regexp_extract(zipcode, '^ *(\d{1,9}) *$', 1) AS INT) AS zip,
        coalesce(try_cast(regexp_extract(msa, '^ *(\d{1,9}) *$', 1) AS INT),
            try_cast(regexp_extract(pmsa, '^ *(\d{1,9}) *$', 1) AS INT), 0) AS metro_code
    FROM zip_areas
), counts AS (
    SELECT metro_code, count(*) AS n_sensors
    FROM (
        SELECT arg_min(metro_code, areas.zipcode) AS metro_code
        FROM current_sensors s
        JOIN areas ON zip = try_cast(regexp_extract(s.zipcode, '^ *(\d{1,9}) *$', 1) AS INT)
        GROUP BY sensor_id
    )
    GROUP BY metro_code
)
SELECT metro_code, if(metro_code = 0, 'No MSA region', min(metro_name)) AS metro_name, n_sensors,
    (row_number() OVER (ORDER BY n_sensors DESC, metro_code))::INT AS metro_rank
FROM counts JOIN areas USING (metro_code)
GROUP BY metro_code, n_sensors
