SELECT sale_date, store_id, product_id, city, category, units_sold, revenue, stock_on_hand, avg_temp, rain_mm,
       promo_active, discount, event_name, event_impact
FROM feature_rows
