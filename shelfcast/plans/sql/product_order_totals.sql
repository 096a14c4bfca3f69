SELECT product_id, sum(reorder_units) AS total_reorder,
       count(DISTINCT store_id) FILTER (reorder_units > 0) AS ordering_stores,
       count(DISTINCT store_id) FILTER (priority = 'ALTA') AS urgent_stores,
       sum(reorder_units) * any_value(list_price) AS order_value
FROM orders_due LEFT JOIN products USING (product_id) GROUP BY product_id
