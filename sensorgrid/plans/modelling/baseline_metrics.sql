WITH scored AS (
    SELECT dataset, um2_5, avg(um2_5) FILTER (dataset = 'train') OVER () AS predicted,
        um2_5 - predicted AS e
    FROM clean_readings JOIN split_readings USING (entry_id)
)
SELECT dataset, count(*) AS n, predicted, avg(e * e) AS mse, sqrt(mse) AS rmse, avg(abs(e)) AS mae,
    round(1 - mse / nullif(var_pop(um2_5), 0), 9) AS r2,
    avg(CASE WHEN um2_5 >= 0 AND predicted >= 0
        THEN pow(ln(1 + um2_5) - ln(1 + predicted), 2) END) AS msle,
    100 * avg(abs(e / nullif(um2_5, 0))) AS mape
FROM scored
GROUP BY dataset, predicted
