-- The polled records with the times of their poll and of their sensor's last report.
SELECT * REPLACE (try(to_timestamp(last_seen)) AS last_seen),
    CASE WHEN regexp_full_match(file_name, '\d{12}\.parquet')
        THEN timezone('UTC', try_strptime(file_name[1:12], '%Y%m%d%H%M')) END AS poll_ts
FROM sensor_snapshots
