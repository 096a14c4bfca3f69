WITH compared AS (
    SELECT sale.sale_date, sale.city, sale.record_id, sale.units_sold, avg(earlier.units_sold) AS base
    FROM (SELECT *, sale_date - unnest([7, 14, 21, 28]) AS earlier_date FROM sales) AS sale
    JOIN sales AS earlier
      ON earlier.sale_date = earlier_date AND earlier.store_id = sale.store_id AND earlier.product_id = sale.product_id
    WHERE sale.units_sold IS NOT NULL AND earlier.units_sold IS NOT NULL GROUP BY ALL
)
SELECT happenings.*, count(base) AS sale_rows, coalesce(sum(units_sold), 0)::BIGINT AS units_sold,
       coalesce(sum(base), 0) AS baseline_units, if(sum(base) > 0, sum(units_sold) / sum(base), NULL) AS measured_factor
FROM happenings LEFT JOIN compared USING (sale_date, city) WHERE event_name <> 'none' GROUP BY ALL
