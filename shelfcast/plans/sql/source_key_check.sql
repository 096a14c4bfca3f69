WITH keyed AS (
    SELECT 'daily_sales' AS source_table, record_id, sale_date, [store_id, product_id] AS member FROM daily_sales
    UNION ALL SELECT 'store_weather', record_id, sale_date, [store_id] FROM store_weather
    UNION ALL SELECT 'promotions', record_id, sale_date, [product_id] FROM promotions
    UNION ALL SELECT 'city_events', record_id, sale_date, [city] FROM city_events
), counted AS (
    SELECT *, count(sale_date) OVER (PARTITION BY source_table, sale_date, member) AS copies FROM keyed
)
SELECT source_table, count(record_id) AS total_rows, count(record_id) - count(sale_date) AS undated_rows,
       count(DISTINCT (sale_date, member)) FILTER (copies > 0) AS distinct_keys,
       count(DISTINCT (sale_date, member)) FILTER (copies > 1) AS repeated_keys,
       count(sale_date) - count(DISTINCT record_id) FILTER (copies > 0) AS replayed_rows,
       count(DISTINCT record_id) FILTER (copies > 0) - distinct_keys AS superseded_rows,
       coalesce(max(copies), 0) AS max_rows_per_key
FROM (SELECT unnest(['daily_sales', 'store_weather', 'promotions', 'city_events']) AS source_table)
LEFT JOIN counted USING (source_table) GROUP BY source_table
