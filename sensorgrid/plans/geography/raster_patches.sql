WITH wanted AS (
    SELECT sensor_id, lat, lon, raster, floor((north - lat) / pixel_h)::BIGINT + dr AS pixel_row,
        floor((lon - west) / pixel_w)::BIGINT + dc AS pixel_col
    FROM sensor_spots
    JOIN (SELECT DISTINCT raster, west, north, pixel_w, pixel_h FROM raster_tiles)
        ON raster = if(lat > 37.94758957156296, 'scene_north', 'scene_south'),
    range(-20, 20) AS down(dr), range(-20, 20) AS across(dc)
)
SELECT sensor_id, lat, lon, raster AS scene, list(pixel ORDER BY pixel_row, pixel_col, band) AS patch
FROM wanted JOIN raster_pixels USING (raster, pixel_row, pixel_col)
WHERE band BETWEEN 1 AND 3
GROUP BY ALL
HAVING count(*) = 4800
