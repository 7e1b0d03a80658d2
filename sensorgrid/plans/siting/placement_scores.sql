WITH scaled AS (
    SELECT *, 1 - robust_lonely AS bare,
        coalesce((preds - min(preds) OVER ())
            / nullif(max(preds) OVER () - min(preds) OVER (), 0), 0) AS p,
        coalesce((bare - min(bare) OVER ())
            / nullif(max(bare) OVER () - min(bare) OVER (), 0), 0) AS l
    FROM weekly_cell_summary
)
SELECT x, y, lat, lon, round(p, 9) AS preds_scaled, round(l, 9) AS lonely_scaled,
    round(0.8 * p + 0.2 * l, 9) AS score
FROM scaled
WHERE $in_box(lat, lon)
