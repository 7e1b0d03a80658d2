SELECT entry_id, sensor_id,
    CASE WHEN tenth <= 6 THEN 'train' WHEN tenth = 7 THEN 'dev' ELSE 'test' END AS dataset
FROM (SELECT *, ('0x' || md5(entry_id::VARCHAR)[1:8])::BIGINT % 10 AS tenth FROM clean_readings)
