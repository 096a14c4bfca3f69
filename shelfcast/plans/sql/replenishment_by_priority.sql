SELECT priority_filter,
       row_number() OVER (PARTITION BY priority_filter
                          ORDER BY reorder_units DESC, store_id, product_id, category NULLS FIRST)::INT AS row_no,
       * EXCLUDE (priority_filter)
FROM (SELECT *, unnest([priority, 'ALL']) AS priority_filter FROM orders_due) QUALIFY row_no <= 100
