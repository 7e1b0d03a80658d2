WITH terrain AS (
    SELECT lat, lon, max(pixel) FILTER (raster = 'ndvi') AS ndvi,
        max(pixel) FILTER (raster = 'elevation') AS elevation
    FROM (
        SELECT DISTINCT lat, lon, raster, 1 AS band, floor((north - lat) / pixel_h) AS pixel_row,
            floor((lon - west) / pixel_w) AS pixel_col
        FROM (SELECT DISTINCT lat, lon FROM training_extract),
            (SELECT DISTINCT raster, west, north, pixel_w, pixel_h FROM raster_tiles)
    ) JOIN raster_pixels USING (raster, band, pixel_row, pixel_col)
    GROUP BY ALL
), vectors AS (
    SELECT entry_id, list(mean ORDER BY slot) AS slots FROM other_neighbors GROUP BY ALL
)
SELECT entry_id, ts, um2_5,
    coalesce(monitor_pm25, avg(monitor_pm25) OVER (PARTITION BY ts)) AS monitor_pm25,
    humidity, temperature, wind_x, wind_y, if(ndvi NOT IN (-32767, -32768), ndvi, 0) AS ndvi,
    if(elevation NOT IN (-32767, -32768), elevation, 0) AS elevation,
    slots[1] AS neighbor_0, slots[2] AS neighbor_1, slots[3] AS neighbor_2,
    slots[4] AS neighbor_3, slots[5] AS neighbor_4, slots[6] AS neighbor_5,
    slots[7] AS neighbor_6, slots[8] AS neighbor_7, slots[9] AS neighbor_8,
    slots[10] AS neighbor_9, slots[11] AS neighbor_10, slots[12] AS neighbor_11,
    slots[13] AS neighbor_12, slots[14] AS neighbor_13, slots[15] AS neighbor_14,
    slots[16] AS neighbor_15, slots[17] AS neighbor_16, slots[18] AS neighbor_17,
    slots[19] AS neighbor_18, slots[20] AS neighbor_19, slots[21] AS neighbor_20,
    slots[22] AS neighbor_21, slots[23] AS neighbor_22, slots[24] AS neighbor_23,
    slots[25] AS neighbor_24
FROM training_extract LEFT JOIN terrain USING (lat, lon) JOIN vectors USING (entry_id)
