-- One row per pixel, with its raster's corner and pixel size.
SELECT raster, band, west, north, pixel_w, pixel_h, row_off + place // width AS pixel_row,
    col_off + place % width AS pixel_col, pixel
FROM (SELECT *, generate_subscripts(pixels, 1) - 1 AS place, unnest(pixels) AS pixel FROM raster_tiles)
