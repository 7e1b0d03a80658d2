-- Per training reading and slot, the mean of the other readings there.
SELECT r.entry_id, slot, coalesce(avg(o.um2_5), 0) AS mean
FROM training_extract r CROSS JOIN neighbor_offsets
LEFT JOIN training_extract o
    ON o.ts = r.ts AND o.x = r.x + dx AND o.y = r.y + dy AND o.entry_id <> r.entry_id
GROUP BY ALL
