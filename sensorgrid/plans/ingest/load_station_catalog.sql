WITH parts AS (
    SELECT line_id, unnest(regexp_extract(raw_line,
        '^([A-Za-z0-9]{6}) (\d{5})((?s).*) ([+-][\d.]+) +([+-][\d.]+) +([+-][\d.]+) +(\d{8}) +(\d{8}) *$',
        ['usaf', 'wban_number', 'descriptor', 'lat', 'lon', 'elev_m', 'first_day', 'last_day']))
    FROM station_lines
), typed AS (
    SELECT line_id, usaf, wban_number, trim(descriptor, ' ') AS descriptor,
        try_cast(lat AS DOUBLE) AS lat, try_cast(lon AS DOUBLE) AS lon,
        try_cast(elev_m AS DOUBLE) AS elev_m,
        try_strptime(first_day, '%Y%m%d')::DATE AS begin_date,
        try_strptime(last_day, '%Y%m%d')::DATE AS end_date
    FROM parts
)
SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL
