SELECT model, dimension, member, count(*) AS pair_rows, sum(if(error > 0, error, 0)) AS over_units,
       sum(if(error < 0, -error, 0)) AS under_units, sqrt(avg(error * error)) AS rmse,
       sum(abs(error)) / nullif(sum(abs(units_sold)), 0) AS wape
FROM (SELECT *, unnest(['store', 'product', 'category']) AS dimension,
             unnest([store_id, product_id, category]) AS member FROM pairs)
GROUP BY ALL
