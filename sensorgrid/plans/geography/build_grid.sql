WITH bounds AS (
    SELECT x::INT AS x, y::INT AS y,
        degrees(atan(sinh(asinh(tan(radians(37.2781261))) + y * 500 / 6378137))) AS min_lat,
        degrees(atan(sinh(asinh(tan(radians(37.2781261))) + (y + 1) * 500 / 6378137))) AS max_lat,
        -122.683496 + degrees(x * 500 / 6378137) AS min_lon,
        -122.683496 + degrees((x + 1) * 500 / 6378137) AS max_lon
    FROM range(194) AS xs(x), range(221) AS ys(y)
), cells AS (
    SELECT *, (min_lat + max_lat) / 2 AS lat, (min_lon + max_lon) / 2 AS lon FROM bounds
), rings AS (
    -- This ray goes north.
    SELECT lat, lon, feature_id, area_name, polygon_no, ring_no,
        count(*) FILTER ((lon1 > lon) <> (lon2 > lon)
            AND lat < lat1 + (lat2 - lat1) * (lon - lon1) / (lon2 - lon1)) % 2 = 1 AS inside,
        bool_or((lon2 - lon1) * (lat - lat1) = (lat2 - lat1) * (lon - lon1)
            AND lat BETWEEN least(lat1, lat2) AND greatest(lat1, lat2)) AS touched
    FROM cells
    JOIN area_edges ON lon BETWEEN least(lon1, lon2) AND greatest(lon1, lon2)
    WHERE area_name = 'Open Water'
    GROUP BY ALL
), held AS (
    SELECT DISTINCT lat, lon, feature_id, area_name
    FROM rings
    GROUP BY lat, lon, feature_id, area_name, polygon_no
    QUALIFY bool_or(inside AND ring_no = 0) AND NOT bool_or(inside AND ring_no > 0)
        AND NOT bool_or(bool_or(touched)) OVER (PARTITION BY lat, lon, feature_id)
), terrain AS (
    SELECT lat, lon, max(pixel) FILTER (raster = 'ndvi') AS ndvi,
        max(pixel) FILTER (raster = 'elevation') AS elevation
    FROM (
        SELECT DISTINCT lat, lon, raster, 1 AS band, floor((north - lat) / pixel_h) AS pixel_row,
            floor((lon - west) / pixel_w) AS pixel_col
        FROM cells, (SELECT DISTINCT raster, west, north, pixel_w, pixel_h FROM raster_tiles)
    ) JOIN raster_pixels USING (raster, band, pixel_row, pixel_col)
    GROUP BY ALL
)
SELECT x, y, min_lat, max_lat, min_lon, max_lon, lat AS center_lat, lon AS center_lon,
    EXISTS (SELECT 1 FROM held WHERE held.lat = cells.lat AND held.lon = cells.lon) AS in_water, ndvi
FROM cells LEFT JOIN terrain USING (lat, lon)
