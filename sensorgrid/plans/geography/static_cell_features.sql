WITH terrain AS (
    SELECT lat, lon, max(pixel) FILTER (raster = 'ndvi') AS ndvi,
        max(pixel) FILTER (raster = 'elevation') AS elevation
    FROM (
        SELECT DISTINCT lat, lon, raster, 1 AS band, floor((north - lat) / pixel_h) AS pixel_row,
            floor((lon - west) / pixel_w) AS pixel_col
        FROM land_cells, (SELECT DISTINCT raster, west, north, pixel_w, pixel_h FROM raster_tiles)
    ) JOIN raster_pixels USING (raster, band, pixel_row, pixel_col)
    GROUP BY ALL
), sensors AS (
    SELECT x, y, list(sensor_id ORDER BY nn_rank) AS ids FROM nearest_sensors_per_cell GROUP BY ALL
), pairs AS (
    SELECT x, y, kind, id, $km(c.lat, c.lon, s.lat, s.lon) AS km
    FROM land_cells c, (SELECT DISTINCT kind, id, lat, lon FROM reporting_stations) s
), nearest AS (
    SELECT x, y, first(id ORDER BY km, id) FILTER (kind = 'monitor') AS closest_site,
        first(id ORDER BY km, id) FILTER (kind = 'wind') AS closest_station
    FROM pairs GROUP BY ALL
)
SELECT x, y, lat AS center_lat, lon AS center_lon,
    if(ndvi NOT IN (-32767, -32768), ndvi, 0) AS ndvi,
    if(elevation NOT IN (-32767, -32768), elevation, 0) AS elevation,
    ids[1] AS nn_1, ids[2] AS nn_2, ids[3] AS nn_3, ids[4] AS nn_4, ids[5] AS nn_5,
    closest_site, closest_station
FROM land_cells
LEFT JOIN terrain USING (lat, lon)
LEFT JOIN sensors USING (x, y)
LEFT JOIN nearest USING (x, y)
