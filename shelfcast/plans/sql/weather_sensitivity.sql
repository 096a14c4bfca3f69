WITH readings AS (
    SELECT product_id, units_sold, unnest(['avg_temp', 'rain_mm']) AS driver, unnest([avg_temp, rain_mm]) AS reading
    FROM sales JOIN weather USING (sale_date, store_id)
)
SELECT product_id, driver, count(*) AS pair_rows,
       if(count(DISTINCT reading) > 1, round(regr_slope(units_sold, reading), 6), NULL) AS slope,
       if(count(DISTINCT reading) > 1 AND count(DISTINCT units_sold) > 1, round(corr(units_sold, reading), 6), NULL)
           AS correlation
FROM readings WHERE units_sold IS NOT NULL AND reading IS NOT NULL GROUP BY ALL
