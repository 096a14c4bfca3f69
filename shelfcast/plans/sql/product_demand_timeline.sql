SELECT product_id, sale_date, sum(units_sold)::BIGINT AS units_sold, sum(predicted_units) AS predicted_units,
       count(DISTINCT store_id) AS store_count
FROM (FROM sales UNION ALL BY NAME FROM published_forecasts) GROUP BY ALL
