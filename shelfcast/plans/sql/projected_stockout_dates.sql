WITH running AS (
    SELECT *, sum(coalesce(predicted_units, 0)) OVER (PARTITION BY store_id, product_id ORDER BY sale_date) AS so_far,
           min(sale_date) OVER () AS first_day
    FROM published_forecasts LEFT JOIN last_stock USING (store_id, product_id)
)
SELECT store_id, product_id, stock_on_hand, sum(coalesce(predicted_units, 0)) AS forecast_units,
       min(sale_date) FILTER (so_far > stock_on_hand) AS stockout_date,
       (min(sale_date - first_day) FILTER (so_far > stock_on_hand))::INT AS cover_days
FROM running GROUP BY ALL
