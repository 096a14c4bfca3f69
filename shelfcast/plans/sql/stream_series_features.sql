SELECT store_id, product_id, count(*)::INT AS kept_rows, min(sale_date) AS first_date, max(sale_date) AS last_date,
       coalesce(max(units_sold) FILTER (age = 7), 0) AS next_lag_7, coalesce(avg(units_sold), 0) AS next_mean_7
FROM (SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY sale_date DESC) AS age FROM sales)
WHERE age <= 7 GROUP BY ALL
