SELECT edge::INT AS lower_s, lower_s + 30 AS upper_s, count(seconds) AS n
FROM range(0, 210, 30) AS edges(edge)
LEFT JOIN (SELECT since_modified_ms / 1000 AS seconds FROM ingest_snapshots)
    ON seconds >= edge AND (seconds < edge + 30 OR seconds = 210 AND edge = 180)
GROUP BY edge
