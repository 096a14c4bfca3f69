SELECT sale_date, store_id, product_id, category, promo_factor, weather_factor FROM factors
