WITH old_sales AS (
    FROM daily_sales WHERE sale_date IS NOT NULL AND received_at < TIMESTAMP '2025-12-01'
    QUALIFY row_number() OVER (PARTITION BY sale_date, store_id, product_id ORDER BY record_id DESC) = 1
), old_state AS (
    SELECT sale_date, store_id, product_id, units_sold, coalesce(lag(units_sold, 7) OVER series, 0) AS lag_7,
           coalesce(avg(units_sold) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) AS mean_7
    FROM old_sales WINDOW series AS (PARTITION BY store_id, product_id ORDER BY sale_date)
), changed AS (
    SELECT sale_date, store_id, product_id, units_sold, lag_7, mean_7 FROM lagged EXCEPT FROM old_state
)
SELECT changed.*, if(record_id IS NULL, 'inserted', 'updated') AS change_kind
FROM changed LEFT JOIN old_sales USING (sale_date, store_id, product_id)
