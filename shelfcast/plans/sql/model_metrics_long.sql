SELECT model, category, unnest(['MAE', 'RMSE']) AS metric,
       unnest([avg(abs(error)), sqrt(avg(error * error))]) AS metric_value, count(*) AS pair_rows
FROM pairs GROUP BY model, category
