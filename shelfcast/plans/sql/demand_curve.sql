SELECT product_id, store_id,
       row_number() OVER (PARTITION BY product_id, store_id ORDER BY sale_date, doc_id)::INT AS point_no,
       sale_date, predicted_units
FROM published_forecasts QUALIFY dense_rank() OVER (ORDER BY product_id) <= 5
