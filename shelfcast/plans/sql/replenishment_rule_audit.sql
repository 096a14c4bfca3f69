SELECT line_id, cells[1] AS store_id, cells[2] AS product_id,
       doubles[6] AS target_stock, round(1.20 * doubles[4]) AS due_target_stock,
       doubles[7] AS reorder_units, greatest(due_target_stock - doubles[5], 0) AS due_reorder_units,
       cells[8] AS priority,
       if(due_reorder_units > 0.55 * doubles[4], 'ALTA', if(due_reorder_units > 0, 'MEDIA', 'BAJA')) AS due_priority,
       concat_ws(',', if(target_stock <> due_target_stock, 'target_stock', NULL),
                 if(reorder_units <> due_reorder_units, 'reorder_units', NULL),
                 if(priority <> due_priority, 'priority', NULL)) AS departures
FROM result_cells
WHERE feed = 'replenishment' AND list_count(cells[1:8]) = 8 AND list_count(doubles[4:7]) = 4 AND departures <> ''
