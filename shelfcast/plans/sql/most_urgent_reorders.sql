SELECT row_number() OVER (ORDER BY list_position(['ALTA', 'MEDIA', 'BAJA'], priority), reorder_units DESC,
                                   store_id, product_id, category NULLS FIRST)::INT AS row_no, *
FROM orders_due QUALIFY row_no <= 20
