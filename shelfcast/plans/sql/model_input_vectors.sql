WITH training AS (FROM feature_rows WHERE sale_date < DATE '2025-10-01' AND units_sold IS NOT NULL)
SELECT sale_date, store_id, product_id, units_sold,
       [(SELECT label_index FROM indexed_labels WHERE field_name = 'product_id' AND label = product_id),
        (SELECT label_index FROM indexed_labels WHERE field_name = 'store_id' AND label = store_id),
        (SELECT label_index FROM indexed_labels WHERE field_name = 'category' AND label IS NOT DISTINCT FROM category),
        sale_year, sale_month, day_of_week, is_weekend,
        if(isfinite(avg_temp), avg_temp, (SELECT coalesce(avg(avg_temp), 0) FROM training WHERE isfinite(avg_temp))),
        if(isfinite(rain_mm), rain_mm, 0), promo_active, if(isfinite(discount), discount, 0),
        if(isfinite(event_impact), event_impact, 0), lag_7, mean_7,
        coalesce(stock_on_hand, (SELECT avg(stock_on_hand) FROM training), 0)]::DOUBLE[] AS features
FROM feature_rows
