SELECT NULL::DATE AS run_date, local_date, count(*) AS n_facts, count(m.ts) AS n_monthly,
    count(t.ts) AS n_training, count(*) AS n_added, 0::BIGINT AS n_revised,
    avg(m.um2_5) AS mean_um2_5, avg(f.temperature) FILTER (m.ts IS NOT NULL) AS mean_temperature
FROM fuse_daily_facts f
LEFT JOIN curate_monthly_facts m ON m.sensor_id = f.sensor_id AND m.ts = f.ts
LEFT JOIN facts_training_table t ON t.sensor_id = f.sensor_id AND t.ts = f.ts
GROUP BY local_date
