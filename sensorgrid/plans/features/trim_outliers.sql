WITH readings AS (
    SELECT entry_id, dataset, um2_5 FROM clean_readings JOIN split_readings USING (entry_id)
)
SELECT *
FROM readings, (SELECT quantile_cont(um2_5, 0.999) AS cutoff FROM readings WHERE dataset = 'train')
WHERE um2_5 < cutoff
