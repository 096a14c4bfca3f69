WITH horizon AS (
    FROM lagged WHERE sale_date >= DATE '2025-10-01' QUALIFY sale_date - min(sale_date) OVER () < 7
), demand AS (
    SELECT store_id, product_id, category, sum(round(mean_7)) AS demand_7d FROM horizon GROUP BY ALL
)
SELECT *, round(1.20 * demand_7d) AS target_stock,
       if(target_stock > stock_on_hand, target_stock - stock_on_hand, 0) AS reorder_units,
       if(reorder_units > 0.55 * demand_7d, 'ALTA', if(reorder_units > 0, 'MEDIA', 'BAJA')) AS priority
FROM demand LEFT JOIN peak_stock USING (store_id, product_id)
