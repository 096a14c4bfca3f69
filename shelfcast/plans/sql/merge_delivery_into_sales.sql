SELECT * EXCLUDE (line_id),
       CASE WHEN line_id IS NULL THEN 'kept' WHEN bool_or(line_id IS NULL) OVER sale THEN 'updated'
            ELSE 'inserted' END AS origin
FROM (FROM delivered_sales UNION ALL BY NAME SELECT * EXCLUDE (record_id, received_at) FROM sales)
WINDOW sale AS (PARTITION BY sale_date, store_id, product_id)
QUALIFY row_number() OVER (sale ORDER BY line_id DESC NULLS LAST) = 1
