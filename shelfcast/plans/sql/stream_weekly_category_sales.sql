SELECT date_trunc('week', sale_date)::DATE AS week_start, store_id, category, count(*) AS sale_rows,
       coalesce(sum(units_sold), 0)::BIGINT AS units_sold, count(*) FILTER (stock_on_hand <= 0) AS stockout_rows
FROM sales GROUP BY ALL
