SELECT line_id, cells[1] AS sale_date, cells[2] AS store_id, cells[3] AS product_id, cells[4] AS category,
       doubles[5] AS predicted_units, doubles[6] AS lower_units, doubles[7] AS upper_units, cells[8] AS model,
       nullif(concat_ws(',', if(sale_date IS NULL, 'sale_date', NULL), if(store_id IS NULL, 'store_id', NULL),
                        if(product_id IS NULL, 'product_id', NULL), if(category IS NULL, 'category', NULL),
                        if(predicted_units IS NULL, 'predicted_units', NULL),
                        if(lower_units IS NULL AND cells[6] IS NOT NULL, 'lower_units', NULL),
                        if(upper_units IS NULL AND cells[7] IS NOT NULL, 'upper_units', NULL)), '') AS violations,
       violations IS NULL AS is_valid
FROM result_cells WHERE feed = 'forecasts' AND cells IS NOT NULL
