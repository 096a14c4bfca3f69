SELECT row_number() OVER (ORDER BY reorder_units DESC, store_id, product_id, category NULLS FIRST) AS row_no, *
FROM orders_due
