WITH asked AS (
    SELECT DISTINCT request_id, priority AS wanted, coalesce(row_limit, 100) AS row_limit
    FROM api_requests WHERE endpoint = 'replenishment'
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id
                          ORDER BY reorder_units DESC, store_id, product_id, category NULLS FIRST)::INT AS row_no,
       orders_due.*
FROM asked JOIN orders_due ON wanted IS NULL OR wanted = priority
WHERE row_limit BETWEEN 1 AND 500 QUALIFY row_no <= row_limit
