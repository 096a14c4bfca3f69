SELECT * EXCLUDE (stock_date), round(1.20 * demand_7d) AS target_stock,
       if(target_stock > stock_on_hand, target_stock - stock_on_hand, 0) AS reorder_units,
       if(reorder_units > 0.55 * demand_7d, 'ALTA', if(reorder_units > 0, 'MEDIA', 'BAJA')) AS priority, stock_date
FROM week_demand LEFT JOIN last_stock USING (store_id, product_id)
