WITH ranked AS (
    SELECT store_id, product_id, model, round(sqrt(avg(error * error)), 6) AS rmse, count(*) AS pair_rows,
           row_number() OVER (PARTITION BY store_id, product_id ORDER BY rmse, precedence, model) AS place
    FROM pairs GROUP BY store_id, product_id, model, precedence
)
SELECT best.* EXCLUDE (place), runner.model AS runner_up, runner.rmse AS runner_up_rmse
FROM (FROM ranked WHERE place = 1) AS best
LEFT JOIN (FROM ranked WHERE place = 2) AS runner USING (store_id, product_id)
