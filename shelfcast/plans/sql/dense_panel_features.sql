WITH days AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date,
           store_id, product_id
    FROM sales GROUP BY store_id, product_id
), panel AS (
    SELECT days.*, record_id IS NULL AS is_filled, coalesce(units_sold, 0) AS units_sold
    FROM days LEFT JOIN sales USING (sale_date, store_id, product_id)
)
SELECT *, lag(units_sold, 7, 0) OVER series AS lag_7,
       coalesce(avg(units_sold) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) AS mean_7
FROM panel WINDOW series AS (PARTITION BY store_id, product_id ORDER BY sale_date)
