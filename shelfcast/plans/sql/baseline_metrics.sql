WITH tested AS (
    SELECT units_sold, unnest(['lag_7', 'mean_7']) AS model, unnest([lag_7, mean_7]) - units_sold AS error
    FROM lagged WHERE sale_date >= DATE '2025-10-01' AND units_sold IS NOT NULL
)
SELECT model, count(error) AS test_rows, round(avg(abs(error)), 3) AS mae, round(sqrt(avg(error * error)), 3) AS rmse,
       if(count(DISTINCT units_sold) > 1, round(1 - avg(error * error) / var_pop(units_sold), 4), NULL) AS r2
FROM (SELECT unnest(['lag_7', 'mean_7']) AS model) LEFT JOIN tested USING (model) GROUP BY model
