WITH days AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date FROM sales
)
SELECT sale_date, strftime(sale_date, '%Y-%m-%d') AS date_text, year(sale_date)::INT AS sale_year,
       month(sale_date)::INT AS sale_month, (dayofweek(sale_date) + 1)::INT AS day_of_week,
       (isodow(sale_date) >= 6)::INT AS is_weekend,
       [1, 1, 1, 1, 1.10, 1.10, 0.93][isodow(sale_date)]::DOUBLE AS day_factor,
       count(record_id) AS sale_rows, coalesce(sum(units_sold), 0)::BIGINT AS units_sold
FROM days LEFT JOIN sales USING (sale_date) GROUP BY ALL
