WITH boxed AS (
    SELECT * FROM fuse_daily_facts
    WHERE lat > 37.701933 AND lat < 38.008050 AND lon > -122.536985 AND lon < -122.186437
)
SELECT 'monthly' AS grain, boxed.*, wkday, daytype, timeofday, wind_compass
FROM boxed JOIN curate_monthly_facts USING (sensor_id, ts)
WHERE local_date BETWEEN DATE '2020-10-31' AND DATE '2020-11-01'
UNION ALL BY NAME
SELECT 'daily' AS grain, *
FROM boxed
WHERE local_date BETWEEN DATE '2020-11-01' AND DATE '2020-11-03'
    AND hour($local(ts)) BETWEEN 1 AND 12
