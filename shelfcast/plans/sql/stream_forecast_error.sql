SELECT model, sale_date, count(*) AS pair_rows, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM pairs GROUP BY ALL
