WITH points AS (
    SELECT 'linear' AS axis, preds AS v FROM weekly_cell_summary
    UNION ALL
    SELECT 'log', ln(preds) FROM weekly_cell_summary WHERE preds > 0
), spans AS (
    SELECT axis, if(min(v) = max(v), 0.5, 0) AS margin, min(v) - margin AS low,
        (max(v) + margin - low) / 10 AS width
    FROM points GROUP BY axis
), bins AS (
    SELECT axis, bin::INT AS bin, low + bin * width AS lower_edge,
        low + (bin + 1) * width AS upper_edge
    FROM spans, range(10) AS numbers(bin)
)
SELECT bins.*, count(*) FILTER (v >= lower_edge AND (v < upper_edge OR bin = 9)) AS n
FROM bins JOIN points USING (axis)
GROUP BY ALL
