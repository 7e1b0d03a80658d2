WITH listed AS (
    SELECT poll_ts, sensor_id, last_seen FROM timed_snapshots WHERE poll_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY poll_ts, sensor_id ORDER BY record_id DESC) = 1
), polls AS (
    SELECT poll_ts, lag(poll_ts) OVER (ORDER BY poll_ts) AS previous_ts
    FROM (SELECT DISTINCT poll_ts FROM listed)
    QUALIFY previous_ts IS NOT NULL
), newer AS (
    SELECT polls.*, sensor_id, last_seen FROM polls JOIN listed USING (poll_ts)
), older AS (
    SELECT polls.*, sensor_id, last_seen FROM polls JOIN listed ON listed.poll_ts = previous_ts
)
SELECT poll_ts, previous_ts, count(n.sensor_id) AS n_sensors,
    count(*) FILTER (o.sensor_id IS NULL) AS n_added,
    count(*) FILTER (n.sensor_id IS NULL) AS n_removed, n_added - n_removed AS net_added,
    count(*) FILTER (n.sensor_id = o.sensor_id AND n.last_seen IS DISTINCT FROM o.last_seen)
        AS n_updated
FROM newer n FULL JOIN older o USING (poll_ts, previous_ts, sensor_id)
GROUP BY 1, 2
