SELECT sale_date::VARCHAR AS sale_date, store_id, product_id, category, round(prediction) AS predicted_units,
       round(prediction * 0.82) AS lower_units, round(prediction * 1.18) AS upper_units, model
FROM scores
