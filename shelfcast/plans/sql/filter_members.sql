SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY member) AS row_no,
       dimension = 'store' OR row_no <= 5 AS is_default
FROM (SELECT 'store' AS dimension, store_id AS member FROM published_forecasts
      UNION SELECT 'product', product_id FROM published_forecasts)
