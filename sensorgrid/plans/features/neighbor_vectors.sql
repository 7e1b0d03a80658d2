WITH cells AS (
    SELECT DISTINCT ts, x + dx AS x, y + dy AS y FROM scoring_readings CROSS JOIN neighbor_offsets
), means AS (
    SELECT c.ts, c.x, c.y, slot, coalesce(avg(um2_5), 0) AS mean
    FROM cells c CROSS JOIN neighbor_offsets
    LEFT JOIN scoring_readings r ON r.ts = c.ts AND r.x = c.x + dx AND r.y = c.y + dy
    WHERE c.x BETWEEN 0 AND 193 AND c.y BETWEEN 0 AND 220
    GROUP BY ALL
), vectors AS (
    SELECT ts, x, y, list(mean ORDER BY slot) AS slots, count(*) FILTER (mean > 0) AS n
    FROM means GROUP BY ALL
)
SELECT ts, x, y,
    slots[1] AS neighbor_0, slots[2] AS neighbor_1, slots[3] AS neighbor_2,
    slots[4] AS neighbor_3, slots[5] AS neighbor_4, slots[6] AS neighbor_5,
    slots[7] AS neighbor_6, slots[8] AS neighbor_7, slots[9] AS neighbor_8,
    slots[10] AS neighbor_9, slots[11] AS neighbor_10, slots[12] AS neighbor_11,
    slots[13] AS neighbor_12, slots[14] AS neighbor_13, slots[15] AS neighbor_14,
    slots[16] AS neighbor_15, slots[17] AS neighbor_16, slots[18] AS neighbor_17,
    slots[19] AS neighbor_18, slots[20] AS neighbor_19, slots[21] AS neighbor_20,
    slots[22] AS neighbor_21, slots[23] AS neighbor_22, slots[24] AS neighbor_23,
    slots[25] AS neighbor_24, n::INT AS n_neighbors, 1 / (n + 1) AS lonely_factor
FROM vectors
