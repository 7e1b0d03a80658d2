SELECT $local(fetched_at)::DATE AS fetch_date, channel, count(*) AS n_tried,
    count(DISTINCT sensor_id) AS n_sensors,
    count(*) FILTER (coalesce(http_status, 0) <> 200) AS n_http_failed,
    count(*) FILTER (http_status = 200 AND entries IS NULL) AS n_bad_body,
    count(entries) AS n_good, coalesce(sum(len(entries)), 0)::BIGINT AS n_entries
FROM parsed_payloads
GROUP BY ALL
