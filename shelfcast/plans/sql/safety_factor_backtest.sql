WITH cases AS (
    SELECT model, sum(round(prediction)) AS demand, sum(units_sold) AS actual,
           unnest([1.0, 1.1, 1.2, 1.3, 1.5])::DOUBLE AS safety_factor
    FROM (SELECT *, (sale_date - (SELECT min(sale_date) FROM model_scores)) // 7 AS week_no FROM pairs)
    GROUP BY model, store_id, product_id, week_no
)
SELECT model, safety_factor, count(*) AS case_count, count(*) FILTER (actual > target) AS short_cases,
       sum(greatest(actual - target, 0)) AS short_units, sum(greatest(target - actual, 0)) AS surplus_units
FROM (SELECT *, round(demand * safety_factor) AS target FROM cases) GROUP BY ALL
