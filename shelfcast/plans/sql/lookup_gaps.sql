SELECT store_id, date_trunc('month', sale_date)::DATE AS month_start, count(*) AS sale_rows,
       count(*) - count(weather.sale_date) AS no_weather, count(*) - count(offers.sale_date) AS no_promotion,
       count(*) - count(happenings.sale_date) AS no_event,
       count(*) FILTER (weather.sale_date = offers.sale_date AND happenings.sale_date IS NOT NULL) AS complete_rows
FROM sales
LEFT JOIN weather USING (sale_date, store_id)
LEFT JOIN offers USING (sale_date, product_id)
LEFT JOIN happenings USING (sale_date, city)
GROUP BY ALL
