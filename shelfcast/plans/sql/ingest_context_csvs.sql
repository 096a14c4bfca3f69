WITH accepted AS (FROM checked_lines WHERE reason IS NULL)
SELECT line_id, feed, dates[1] AS sale_date, cells[2] AS store_id, NULL::VARCHAR AS product_id, cells[3] AS city,
       doubles[4] AS avg_temp, doubles[5] AS rain_mm
FROM accepted WHERE feed = 'weather'
UNION ALL BY NAME
SELECT line_id, feed, dates[1] AS sale_date, cells[2] AS product_id, try_cast(integers[3] AS INT) AS promo_active,
       doubles[4] AS discount, cells[5] AS promo_type
FROM accepted WHERE feed = 'promotions'
UNION ALL BY NAME
SELECT line_id, feed, dates[1] AS sale_date, cells[2] AS city, cells[3] AS event_name, doubles[4] AS event_impact
FROM accepted WHERE feed = 'events'
