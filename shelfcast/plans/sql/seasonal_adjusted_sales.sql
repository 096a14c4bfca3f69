SELECT store_id, category, date_trunc('month', sale_date)::DATE AS month_start,
       coalesce(sum(units_sold), 0)::BIGINT AS units_sold, any_value(seasonal_factor) AS seasonal_factor,
       coalesce(sum(units_sold), 0) / any_value(seasonal_factor) AS adjusted_units
FROM factors GROUP BY ALL
