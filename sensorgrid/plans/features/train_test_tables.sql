SELECT entry_id, if(s.dataset = 'test', 'test', 'train') AS dataset,
    monitor_pm25 IS NULL AS monitor_filled, um2_5,
    coalesce(monitor_pm25, avg(monitor_pm25) FILTER (s.dataset <> 'test') OVER (), 0) AS monitor_pm25,
    t.* EXCLUDE (entry_id, ts, um2_5, monitor_pm25)
FROM training_table t JOIN split_readings s USING (entry_id)
