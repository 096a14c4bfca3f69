SELECT *, format('{:,}', round_even(total_units, 0)::BIGINT) AS total_units_text,
       format('{:,}', round_even(total_reorder, 0)::BIGINT) AS total_reorder_text
FROM (SELECT coalesce(sum(predicted_units), 0) AS total_units, count(DISTINCT product_id) AS product_count,
             count(DISTINCT store_id) AS store_count,
             (SELECT coalesce(sum(reorder_units), 0) FROM orders_due) AS total_reorder
      FROM published_forecasts)
