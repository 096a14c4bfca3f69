WITH RECURSIVE steps AS (
    SELECT store_id, product_id, 0 AS day_no, max(sale_date) AS forecast_date,
           list(units_sold::DOUBLE ORDER BY sale_date DESC) AS newest_first
    FROM sales WHERE units_sold IS NOT NULL GROUP BY store_id, product_id
    UNION ALL
    SELECT store_id, product_id, day_no + 1, forecast_date + 1, [list_avg(newest_first[:7])] || newest_first
    FROM steps WHERE day_no < 7
)
SELECT store_id, product_id, day_no, forecast_date, newest_first[1] AS prediction FROM steps WHERE day_no > 0
