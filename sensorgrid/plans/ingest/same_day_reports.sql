-- The records whose sensor was last seen on the local date of the poll.
SELECT *, $local(last_seen)::DATE AS local_date, $floor_time(last_seen, 600) AS ts
FROM timed_snapshots
WHERE $local(last_seen)::DATE = $local(poll_ts)::DATE
