SELECT line_id, cells[1] AS store_id, cells[2] AS product_id, cells[3] AS category, doubles[4] AS demand_7d,
       doubles[5] AS stock_on_hand, doubles[6] AS target_stock, doubles[7] AS reorder_units, cells[8] AS priority,
       nullif(concat_ws(',', if(store_id IS NULL, 'store_id', NULL), if(product_id IS NULL, 'product_id', NULL),
                        if(category IS NULL, 'category', NULL), if(demand_7d IS NULL, 'demand_7d', NULL),
                        if(stock_on_hand IS NULL, 'stock_on_hand', NULL),
                        if(target_stock IS NULL, 'target_stock', NULL),
                        if(reorder_units IS NULL, 'reorder_units', NULL),
                        if(priority IS NULL, 'priority', NULL)), '') AS violations,
       violations IS NULL AS is_valid
FROM result_cells WHERE feed = 'replenishment' AND cells IS NOT NULL
