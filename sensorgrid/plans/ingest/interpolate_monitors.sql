WITH hours AS (
    SELECT * FROM ingest_monitors WHERE pollutant = 'PM2.5'
), spans AS (
    SELECT *, $local(ts)::DATE AS span FROM hours
    UNION ALL
    SELECT *, $local(ts)::DATE - 1 FROM hours WHERE hour($local(ts)) = 0
), steps AS (
    SELECT site, span, epoch(ts) + 600 * step AS t, category, step > 0 AS added
    FROM spans, range(6) AS r(step)
    QUALIFY step = 0 OR ts < max(ts) OVER (PARTITION BY site, span)
), known AS (
    SELECT site, span, epoch(ts) AS known_t, measure, v
    FROM spans UNPIVOT (v FOR measure IN (concentration, raw_concentration, aqi))
), anchors AS (
    SELECT site, span, t, category, added, measure,
        max(known_t) FILTER (known_t <= t) AS t0, arg_max(v, known_t) FILTER (known_t <= t) AS v0,
        min(known_t) FILTER (known_t > t) AS t1, arg_min(v, known_t) FILTER (known_t > t) AS v1
    FROM steps LEFT JOIN known USING (site, span)
    GROUP BY ALL
), filled AS (
    SELECT *, to_timestamp(t) AS ts, coalesce(v0 + (v1 - v0) * (t - t0) / (t1 - t0), v0) AS v
    FROM anchors
), sites AS (
    SELECT site, arg_min(lat, record_id) AS lat, arg_min(lon, record_id) AS lon
    FROM hours GROUP BY site
)
SELECT site, ts, lat, lon,
    max(v) FILTER (measure = 'concentration') AS monitor_pm25,
    max(v) FILTER (measure = 'raw_concentration') AS raw_concentration,
    max(v) FILTER (measure = 'aqi') AS aqi, category, added
FROM filled JOIN sites USING (site)
WHERE $local(ts)::DATE = span
GROUP BY ALL
