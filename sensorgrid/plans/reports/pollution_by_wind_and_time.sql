WITH facts AS (
    SELECT *, avg(um2_5) OVER (PARTITION BY sensor_id) AS overall FROM curate_monthly_facts
), listed AS (
    SELECT sensor_id, um2_5, overall, unnest(['wind_compass', 'timeofday', 'daytype']) AS factor,
        unnest([wind_compass, timeofday, daytype]) AS category
    FROM facts
)
SELECT sensor_id, factor, category, count(*) AS n, avg(um2_5) AS mean_um2_5,
    median(um2_5) AS median_um2_5, max(um2_5) AS max_um2_5,
    CASE WHEN max(overall) > 0 THEN avg(um2_5) / max(overall) END AS ratio
FROM listed
GROUP BY ALL
