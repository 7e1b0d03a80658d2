WITH terrain AS (
    SELECT lat, lon, max(pixel) FILTER (raster = 'ndvi') AS ndvi,
        max(pixel) FILTER (raster = 'elevation') AS elevation
    FROM (
        SELECT DISTINCT lat, lon, raster, 1 AS band, floor((north - lat) / pixel_h) AS pixel_row,
            floor((lon - west) / pixel_w) AS pixel_col
        FROM sensor_spots, (SELECT DISTINCT raster, west, north, pixel_w, pixel_h FROM raster_tiles)
    ) JOIN raster_pixels USING (raster, band, pixel_row, pixel_col)
    GROUP BY ALL
)
SELECT sensor_id, lat, lon, x, y, if(elevation IN (-32767, -32768), 0, elevation) AS elevation,
    if(terrain.ndvi IN (-32767, -32768), 0, terrain.ndvi) AS ndvi
FROM sensor_spots
LEFT JOIN terrain USING (lat, lon)
LEFT JOIN build_grid ON lat >= round(min_lat, 12) AND lat < round(max_lat, 12)
    AND lon >= round(min_lon, 12) AND lon < round(max_lon, 12)
