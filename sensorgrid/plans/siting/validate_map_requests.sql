WITH checked AS (
    SELECT *, CASE
        WHEN coalesce(sw, '') = '' THEN 'missing sw'
        WHEN coalesce(ne, '') = '' THEN 'missing ne'
        WHEN NOT regexp_full_match(sw, '-?\d+(\.\d+)?,-?\d+(\.\d+)?') THEN 'invalid sw'
        WHEN NOT regexp_full_match(ne, '-?\d+(\.\d+)?,-?\d+(\.\d+)?') THEN 'invalid ne'
        WHEN NOT regexp_full_match(q, '([+-]?\d{1,9})?') THEN 'invalid q'
        ELSE 'ok' END AS status
    FROM map_requests
), numbers AS (
    SELECT request_id,
        split_part(sw, ',', 1)::DOUBLE AS sw_lat, split_part(sw, ',', 2)::DOUBLE AS sw_lon,
        split_part(ne, ',', 1)::DOUBLE AS ne_lat, split_part(ne, ',', 2)::DOUBLE AS ne_lon,
        coalesce(nullif(q, '')::INT, 0) AS q
    FROM checked WHERE status = 'ok'
)
SELECT request_id, status, numbers.* EXCLUDE (request_id)
FROM checked LEFT JOIN numbers USING (request_id)
