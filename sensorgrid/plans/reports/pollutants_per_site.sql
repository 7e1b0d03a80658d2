SELECT site, string_agg(DISTINCT pollutant, ',' ORDER BY pollutant) AS pollutants,
    count(DISTINCT pollutant) AS n_pollutants, count(*) AS n_records
FROM ingest_monitors
GROUP BY site
