SELECT entry_id, strftime(wall, '%Y%m%d%H%M')::BIGINT AS created,
    strftime(wall, '%Y/%m/%dT%H:%M') AS created_text,
    hour(wall)::INT AS local_hour, dayofweek(wall)::INT AS wkday,
    [(h = hour(wall))::INT FOR h IN range(24)] AS hour_flags,
    [(d = dayofweek(wall))::INT FOR d IN range(7)] AS day_flags,
    (epoch(ts) / 600)::BIGINT AS slot, concat_ws('_', slot, x, y) AS space_time_id,
    ((epoch(ts) - epoch(TIMESTAMPTZ '2019-09-01 07:00:00+00')) / 60)::BIGINT AS minutes_since
FROM (SELECT *, $local(ts) AS wall FROM clean_readings)
