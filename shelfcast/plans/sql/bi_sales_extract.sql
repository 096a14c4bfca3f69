SELECT date_trunc('month', sale_date)::DATE AS month_start, store_id, product_id, product_name, category,
       count(*) AS sale_rows, coalesce(sum(units_sold), 0)::BIGINT AS units_sold,
       round(coalesce(sum(revenue), 0), 2) AS revenue
FROM sales GROUP BY ALL
