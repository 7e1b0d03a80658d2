WITH sources AS (
    SELECT * FROM clean_readings JOIN split_readings USING (entry_id) WHERE dataset = 'train'
), means AS (
    SELECT r.entry_id, lag_steps, slot, coalesce(avg(s.um2_5), 0) AS mean
    FROM clean_readings r CROSS JOIN neighbor_offsets CROSS JOIN (VALUES (0), (1)) AS l(lag_steps)
    LEFT JOIN sources s
        ON epoch(s.ts) = epoch(r.ts) - 600 * lag_steps AND s.x = r.x + dx AND s.y = r.y + dy
    WHERE slot <> 12
    GROUP BY ALL
)
SELECT entry_id, lag_steps,
    slots[1] AS ring_0, slots[2] AS ring_1, slots[3] AS ring_2, slots[4] AS ring_3,
    slots[5] AS ring_4, slots[6] AS ring_5, slots[7] AS ring_6, slots[8] AS ring_7,
    slots[9] AS ring_8, slots[10] AS ring_9, slots[11] AS ring_10, slots[12] AS ring_11,
    slots[13] AS ring_12, slots[14] AS ring_13, slots[15] AS ring_14, slots[16] AS ring_15,
    slots[17] AS ring_16, slots[18] AS ring_17, slots[19] AS ring_18, slots[20] AS ring_19,
    slots[21] AS ring_20, slots[22] AS ring_21, slots[23] AS ring_22, slots[24] AS ring_23
FROM (SELECT entry_id, lag_steps, list(mean ORDER BY slot) AS slots FROM means GROUP BY ALL)
