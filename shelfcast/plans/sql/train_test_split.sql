SELECT if(sale_date < DATE '2025-10-01', 'train', 'test') AS split_name, count(*) AS sale_rows,
       count(units_sold) AS labelled_rows, count(DISTINCT (store_id, product_id)) AS series_count,
       min(sale_date) AS first_date, max(sale_date) AS last_date, sum(coalesce(units_sold, 0))::BIGINT AS units_sum,
       sum(lag_7)::BIGINT AS lag_7_sum, sum(mean_7) AS mean_7_sum
FROM lagged GROUP BY ALL
