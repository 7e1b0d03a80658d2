WITH rings AS (
    -- This ray goes north.
    SELECT lat, lon, feature_id, area_name, polygon_no, ring_no,
        count(*) FILTER ((lon1 > lon) <> (lon2 > lon)
            AND lat < lat1 + (lat2 - lat1) * (lon - lon1) / (lon2 - lon1)) % 2 = 1 AS inside,
        bool_or((lon2 - lon1) * (lat - lat1) = (lat2 - lat1) * (lon - lon1)
            AND lat BETWEEN least(lat1, lat2) AND greatest(lat1, lat2)) AS touched
    FROM (SELECT DISTINCT lat, lon FROM sensor_spots)
    JOIN area_edges ON lon BETWEEN least(lon1, lon2) AND greatest(lon1, lon2)
    GROUP BY ALL
), held AS (
    SELECT DISTINCT lat, lon, feature_id, area_name
    FROM rings
    GROUP BY lat, lon, feature_id, area_name, polygon_no
    QUALIFY bool_or(inside AND ring_no = 0) AND NOT bool_or(inside AND ring_no > 0)
        AND NOT bool_or(bool_or(touched)) OVER (PARTITION BY lat, lon, feature_id)
)
SELECT sensor_id, lat, lon, feature_id, area_name, n_entries
FROM sensor_spots JOIN held USING (lat, lon)
