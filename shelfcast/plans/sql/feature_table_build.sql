SELECT sale_date, store_id, product_id, category, units_sold, stock_on_hand, avg_temp, rain_mm, promo_active, discount,
       event_impact, sale_year, sale_month, day_of_week, is_weekend, lag_7, mean_7
FROM feature_rows
