WITH sensors AS (
    SELECT sensor_id, row_number() OVER (ORDER BY md5(sensor_id::VARCHAR), sensor_id) AS place,
        count(*) OVER () AS n, ceil(n / 5) AS n_test
    FROM (SELECT DISTINCT sensor_id FROM clean_readings)
)
SELECT entry_id, sensor_id,
    CASE WHEN place <= n_test THEN 'test' WHEN place <= n_test + ceil((n - n_test) / 8) THEN 'dev'
        ELSE 'train' END AS dataset
FROM clean_readings JOIN sensors USING (sensor_id)
