-- The 25 slots of a neighbourhood.
SELECT dx::INT AS dx, dy::INT AS dy, (dx + 2) * 5 + dy + 2 AS slot
FROM range(-2, 3) AS xs(dx), range(-2, 3) AS ys(dy)
