SELECT sale_date, store_id, product_id, row_number() OVER (ORDER BY sale_date, store_id, product_id) - 1 AS row_index,
       1 + 0.0000025::DOUBLE * row_index AS trend_factor
FROM sales
