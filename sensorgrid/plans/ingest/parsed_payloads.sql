-- The payloads with their list of entries, which is null for a bad one.
SELECT *, CASE WHEN json_type(feeds) = 'ARRAY' THEN json_extract(feeds, '$[*]') END AS entries
FROM (
    SELECT *, json_extract(if(http_status = 200 AND json_valid(body), body, NULL), '$.feeds') AS feeds
    FROM feed_payloads
)
