WITH covered AS (
    SELECT 'store_weather' AS source_table, store_id AS member, sale_date FROM weather
    UNION ALL SELECT 'promotions', product_id, sale_date FROM offers
    UNION ALL SELECT 'city_events', city, sale_date FROM happenings
)
SELECT source_table, member, lag(sale_date) OVER days + 1 AS gap_start, sale_date - 1 AS gap_end,
       (gap_end - gap_start + 1)::INT AS missing_days
FROM covered WINDOW days AS (PARTITION BY source_table, member ORDER BY sale_date) QUALIFY missing_days > 0
