WITH actual AS (
    FROM (SELECT sale_date, store_id, product_id, units_sold, NULL AS line_id FROM sales
          UNION ALL SELECT sale_date, store_id, product_id, units_sold, line_id FROM delivered_sales)
    QUALIFY row_number() OVER (PARTITION BY sale_date, store_id, product_id ORDER BY line_id DESC NULLS LAST) = 1
), served AS (
    SELECT *, (sale_date - min(sale_date) OVER () + 1)::INT AS lead_day FROM published_forecasts
)
SELECT category, lead_day, count(*) AS pair_rows, avg(predicted_units - units_sold) AS bias,
       avg(abs(predicted_units - units_sold)) AS mae, sqrt(avg((predicted_units - units_sold) ** 2)) AS rmse,
       avg(((units_sold - lower_units) * (units_sold - upper_units) <= 0)::INT) AS coverage
FROM served JOIN actual USING (sale_date, store_id, product_id)
WHERE isfinite(predicted_units) AND units_sold IS NOT NULL
GROUP BY ALL
