WITH RECURSIVE weeks AS (
    SELECT store_id, product_id, week_no, greatest(sum(coalesce(predicted_units, 0)), 0) AS demand_7d,
           row_number() OVER (PARTITION BY store_id, product_id ORDER BY week_no) AS step
    FROM (SELECT *, ((sale_date - min(sale_date) OVER ()) // 7 + 1)::INT AS week_no FROM published_forecasts)
    GROUP BY store_id, product_id, week_no
), openings AS (
    SELECT store_id, product_id, 1::BIGINT AS step, stock_on_hand::DOUBLE AS opening_stock FROM last_stock
    UNION ALL
    SELECT store_id, product_id, step + 1, greatest(opening_stock, round(1.20 * demand_7d)) - demand_7d
    FROM openings JOIN weeks USING (store_id, product_id, step)
)
SELECT store_id, product_id, week_no, demand_7d, opening_stock, round(1.20 * demand_7d) AS target_stock,
       if(target_stock > opening_stock, target_stock - opening_stock, 0) AS reorder_units,
       opening_stock + reorder_units - demand_7d AS closing_stock
FROM weeks LEFT JOIN openings USING (store_id, product_id, step)
