WITH vectors AS (
    SELECT ts, x, y, n_neighbors, list_value(*COLUMNS('^neighbor_\d+$')) AS slots
    FROM neighbor_vectors
), hours AS (
    SELECT DISTINCT ts FROM vectors QUALIFY epoch(ts) > max(epoch(ts)) OVER () - 168 * 3600
), means AS (
    SELECT x, y, lat, lon, avg(coalesce(list_avg([s FOR s IN slots IF s > 0]), 0)) AS preds,
        avg(coalesce(n_neighbors, 0)) AS n_neighbors,
        avg(1 / (coalesce(n_neighbors, 0) + 1)) AS lonely_factor
    FROM land_cells CROSS JOIN hours LEFT JOIN vectors USING (ts, x, y)
    GROUP BY ALL
), around AS (
    SELECT * FROM means, range(-5, 6) AS xs(dx), range(-5, 6) AS ys(dy)
)
SELECT c.* EXCLUDE (dx, dy), sum(o.n_neighbors / (1 + sqrt(dx * dx + dy * dy))) AS robust_lonely
FROM around c LEFT JOIN means o ON o.x = c.x + dx AND o.y = c.y + dy
GROUP BY ALL
