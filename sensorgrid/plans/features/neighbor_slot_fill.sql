SELECT slot::INT AS slot, count(mean) AS n_rows, count(*) FILTER (abs(mean) > 0.000001) AS n_filled,
    n_filled / nullif(n_rows, 0) AS filled_share
FROM neighbor_offsets LEFT JOIN other_neighbors USING (slot)
GROUP BY slot
