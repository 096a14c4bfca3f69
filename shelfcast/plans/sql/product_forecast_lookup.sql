WITH asked AS (
    SELECT DISTINCT request_id, product_id, coalesce(row_limit, 100) AS row_limit
    FROM api_requests WHERE endpoint = 'product_forecasts' AND product_id <> ''
)
SELECT request_id, count(doc_id) OVER (PARTITION BY request_id ORDER BY doc_id)::INT AS row_no,
       if(doc_id IS NULL, 'not_found', 'found') AS status, sale_date::VARCHAR AS sale_date, store_id, product_id,
       category, predicted_units, lower_units, upper_units, model
FROM asked LEFT JOIN published_forecasts USING (product_id)
WHERE row_limit BETWEEN 1 AND 1000 QUALIFY row_no <= row_limit
