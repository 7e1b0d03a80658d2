WITH listed AS (
    SELECT sensor_id, channel, fetch_id, unnest(entries) AS entry,
        generate_subscripts(entries, 1) AS place
    FROM parsed_payloads
), timed AS (
    SELECT *, timezone('UTC', date_trunc('minute',
        try_strptime(entry ->> 'created_at', '%Y-%m-%dT%H:%M:%SZ'))) AS ts
    FROM listed
    WHERE regexp_full_match(entry ->> 'created_at', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
), winners AS (
    SELECT sensor_id, channel, ts, json_extract_string(entry,
        ['field1', 'field2', 'field3', 'field4', 'field5', 'field6', 'field7', 'field8']) AS f
    FROM timed
    WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, channel, ts ORDER BY fetch_id DESC, place DESC) = 1
)
SELECT s.sensor_id, s.ts,
    $number(s.f[1]) AS um0_3, $number(s.f[2]) AS um0_5, $number(s.f[3]) AS um1_0,
    $number(s.f[4]) AS um2_5, $number(s.f[5]) AS um5_0, $number(s.f[6]) AS um10_0,
    $number(s.f[7]) AS pm1_0, $number(s.f[8]) AS pm10_0,
    $number(p.f[1]) AS pm1_0_atm, $number(p.f[2]) AS pm2_5_atm, $number(p.f[3]) AS pm10_0_atm,
    $number(p.f[4]) AS uptime, $number(p.f[5]) AS rssi, $number(p.f[6]) AS temperature,
    $number(p.f[7]) AS humidity, $number(p.f[8]) AS pm2_5_cf_1
FROM winners s
LEFT JOIN winners p ON p.channel = 'primary' AND p.sensor_id = s.sensor_id AND p.ts = s.ts
WHERE s.channel = 'secondary'
