SELECT (7 - grouping(store_id, product_id, category))::INT AS filter_mask, store_id, product_id, category,
       count(*) AS forecast_rows, sum(coalesce(predicted_units, 0)) AS predicted_units,
       count(DISTINCT store_id) AS store_count, count(DISTINCT product_id) AS product_count
FROM (SELECT * REPLACE (coalesce(category, 'Sin categoria') AS category) FROM published_forecasts)
GROUP BY CUBE (store_id, product_id, category) HAVING count(*) > 0
