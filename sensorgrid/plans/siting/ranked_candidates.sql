-- All scored cells in the view of each valid request, best first.
SELECT request_id, q, x, y, lat, lon, score,
    count(*) OVER (PARTITION BY request_id) AS n_candidates,
    (row_number() OVER (PARTITION BY request_id ORDER BY score DESC, x, y))::INT AS place
FROM validate_map_requests
JOIN placement_scores ON sw_lat < lat AND lat < ne_lat AND sw_lon < lon AND lon < ne_lon
