SELECT k, count(nearest) AS n, avg(pow(actual - list_avg(nearest[1:k]), 2)) AS mse,
    1 - mse / nullif(var_pop(actual), 0) AS r2
FROM unnest([1, 2, 4, 8, 16, 32, 64, 128]) AS ks(k)
LEFT JOIN nearest_training_readings ON nearest IS NOT NULL
GROUP BY k
