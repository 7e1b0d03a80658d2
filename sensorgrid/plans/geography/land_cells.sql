-- The cells that are not in water, with their centres.
SELECT x, y, center_lat AS lat, center_lon AS lon FROM build_grid WHERE NOT in_water
