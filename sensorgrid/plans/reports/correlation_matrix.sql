WITH measures AS (
    SELECT record_id, name, v
    FROM ingest_snapshots UNPIVOT INCLUDE NULLS (
        v FOR name IN (pm2_5_value, humidity, pressure, temp_f))
)
SELECT a.name AS column_a, b.name AS column_b, count(a.v + b.v) AS n,
    nullif(corr(a.v, b.v), 'nan'::DOUBLE) AS correlation
FROM measures a JOIN measures b USING (record_id)
GROUP BY ALL
