-- Each reading of a dev sensor with the values of its 128 nearest training readings, in order.
WITH kept AS (
    SELECT r.*, epoch(ts) / 60 AS minutes, dataset
    FROM clean_readings r JOIN split_by_sensor USING (entry_id)
    WHERE um2_5 < (SELECT quantile_cont(um2_5, 0.995) FROM clean_readings)
), dev AS (
    SELECT * FROM kept WHERE dataset = 'dev'
), found AS (
    SELECT d.entry_id, min_by(t.um2_5, (
        sqrt(pow(d.minutes - t.minutes, 2) + pow(d.lat - t.lat, 2) + pow(d.lon - t.lon, 2)),
        t.entry_id), 128) AS nearest
    FROM dev d, kept t
    WHERE t.dataset = 'train'
    GROUP BY ALL
)
SELECT entry_id, sensor_id, um2_5 AS actual, nearest FROM dev LEFT JOIN found USING (entry_id)
