SELECT sale_date, store_id, product_id,
       base_units * demand_factor * [1, 1, 1, 1, 1.10, 1.10, 0.93][isodow(sale_date)] * seasonal_factor * promo_factor
           * weather_factor * (1 + event_impact) * (1 + 0.00015::DOUBLE * (sale_date - DATE '2024-01-01'))
           AS expected_raw,
       try_cast(if(expected_raw < 0, 0, round_even(expected_raw, 0)) AS BIGINT) AS expected_units,
       units_sold - expected_units AS residual
FROM factors LEFT JOIN products USING (product_id) LEFT JOIN stores USING (store_id)
