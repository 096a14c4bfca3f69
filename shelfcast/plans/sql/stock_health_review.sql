WITH stocked AS (
    FROM sales WHERE stock_on_hand IS NOT NULL
), spells AS (
    SELECT store_id, product_id, min(sale_date) AS first_day, count(*) AS days
    FROM (SELECT *, sale_date - (row_number() OVER (PARTITION BY store_id, product_id ORDER BY sale_date))::INT AS island
          FROM stocked WHERE stock_on_hand <= 0)
    GROUP BY store_id, product_id, island
), longest AS (
    SELECT store_id, product_id, count(*) AS spell_count, max(days) AS days,
           first(first_day ORDER BY spells.days DESC, first_day) AS spell_start
    FROM spells GROUP BY ALL
)
SELECT store_id, product_id, count(*) AS stock_days, count(*) FILTER (stock_on_hand <= 0) AS empty_days,
       coalesce(max(spell_count), 0) AS spell_count, coalesce(max(days), 0) AS longest_spell_days,
       max(spell_start) AS longest_spell_start, avg(greatest(stock_on_hand, 0)) AS mean_stock,
       if(avg(units_sold) > 0, mean_stock / avg(units_sold), NULL) AS cover_days
FROM stocked LEFT JOIN longest USING (store_id, product_id) GROUP BY store_id, product_id
