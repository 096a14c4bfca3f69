WITH amounts AS (
    -- Whole numbers keep the arithmetic exact: till counts 1e-4, exact_net 1e-8 and cents 1e-2.
    SELECT store_id, sale_date, units_sold + unit_price + revenue IS NOT NULL AS checked,
           (try_cast(revenue::VARCHAR AS DECIMAL(26, 4)) * 10000)::HUGEINT AS till,
           units_sold * (try_cast(unit_price::VARCHAR AS DECIMAL(26, 4)) * 10000)::HUGEINT
               * (10000 - (try_cast(coalesce(discount, 0)::VARCHAR AS DECIMAL(26, 4)) * 10000)::HUGEINT) AS exact_net,
           sign(exact_net) * ((abs(exact_net) + 499999 + abs(exact_net) // 1000000 % 2) // 1000000) AS cents
    FROM sales LEFT JOIN offers USING (sale_date, product_id)
)
SELECT store_id, date_trunc('month', sale_date)::DATE AS month_start, count(*) AS sale_rows,
       count(*) FILTER (checked) AS checked_rows, coalesce(sum(till) FILTER (checked), 0) / 10000 AS till_revenue,
       coalesce(sum(cents) FILTER (checked), 0) / 100 AS net_revenue,
       count(*) FILTER (checked AND coalesce(abs(till - cents * 100) > 100, true)) AS mismatch_rows
FROM amounts GROUP BY ALL
