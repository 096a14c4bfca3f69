SELECT row_number() OVER (PARTITION BY store_id
                          ORDER BY priority, reorder_units DESC, product_id, category NULLS FIRST)::INT AS line_no, *
FROM orders_due WHERE reorder_units > 0
