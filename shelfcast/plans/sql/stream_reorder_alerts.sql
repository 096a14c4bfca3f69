WITH demand AS (
    SELECT store_id, product_id, sum(coalesce(predicted_units, 0)) AS demand_7d FROM first_week GROUP BY ALL
), stock AS (
    SELECT store_id, product_id, sale_date AS stock_date, stock_on_hand
    FROM daily_sales WHERE sale_date IS NOT NULL AND stock_on_hand IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY sale_date DESC, record_id DESC) = 1
)
SELECT *, round(1.20 * demand_7d) AS target_stock,
       if(target_stock > stock_on_hand, target_stock - stock_on_hand, 0) AS reorder_units,
       if(reorder_units > 0.55 * demand_7d, 'ALTA', if(reorder_units > 0, 'MEDIA', 'BAJA')) AS priority
FROM stock JOIN demand USING (store_id, product_id) WHERE reorder_units > 0
