SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY doc_id)::INT AS row_no,
       sale_date::VARCHAR AS sale_date, forecast.* EXCLUDE (doc_id, sale_date)
FROM (SELECT DISTINCT * FROM api_requests WHERE endpoint = 'forecasts') AS asked
JOIN published_forecasts AS forecast
  ON coalesce(asked.store_id, '') IN ('', forecast.store_id)
 AND coalesce(asked.product_id, '') IN ('', forecast.product_id)
 AND coalesce(asked.category, '') IN ('', forecast.category)
WHERE coalesce(row_limit, 100) BETWEEN 1 AND 1000 QUALIFY row_no <= coalesce(row_limit, 100)
