WITH matched AS (
    SELECT *, avg(units_sold) FILTER (promo_active IS DISTINCT FROM 1) OVER (PARTITION BY store_id, product_id) AS base
    FROM sales LEFT JOIN offers USING (sale_date, product_id) WHERE units_sold IS NOT NULL
)
SELECT category, promo_type, discount, count(*) AS promo_rows, sum(units_sold)::BIGINT AS units_sold,
       sum(base) AS baseline_units, if(sum(base) > 0, sum(units_sold) / sum(base), NULL) AS measured_factor,
       1 + 1.7 * discount AS assumed_factor
FROM matched WHERE promo_active = 1 AND base IS NOT NULL GROUP BY ALL
