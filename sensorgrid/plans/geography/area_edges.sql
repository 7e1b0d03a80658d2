WITH features AS (
    SELECT feature_id, area_name, json_extract_string(geojson, '$.coordinates') AS listed,
        if(json_extract_string(geojson, '$.type') = 'Polygon', '[' || listed || ']', listed)
            ::JSON::DOUBLE[][][][] AS parts
    FROM area_shapes
), polygons AS (
    SELECT feature_id, area_name, generate_subscripts(parts, 1) AS p, unnest(parts) AS part
    FROM features
), rings AS (
    SELECT * EXCLUDE (part), generate_subscripts(part, 1) AS r, unnest(part) AS ring FROM polygons
), edges AS (
    SELECT * EXCLUDE (ring), generate_subscripts(ring[2:], 1) AS e, unnest(ring[:-2]) AS a,
        unnest(ring[2:]) AS b
    FROM rings
)
SELECT feature_id, (p - 1)::INT AS polygon_no, (r - 1)::INT AS ring_no, (e - 1)::INT AS edge_no,
    area_name, a[1] AS lon1, a[2] AS lat1, b[1] AS lon2, b[2] AS lat2
FROM edges
