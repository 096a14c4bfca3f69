SELECT DISTINCT record_id, sale_date, store_id, product_id, units_sold, avg_temp, coalesce(rain_mm, 0) AS rain_mm,
       coalesce(promo_active, 0) AS promo_active, coalesce(discount, 0) AS discount, event_name,
       coalesce(event_impact, 0) AS event_impact
FROM daily_sales
LEFT JOIN weather USING (sale_date, store_id)
LEFT JOIN offers USING (sale_date, product_id)
LEFT JOIN happenings USING (sale_date, city)
WHERE sale_date IS NOT NULL
