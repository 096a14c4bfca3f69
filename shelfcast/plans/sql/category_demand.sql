WITH sums AS (
    SELECT coalesce(category, 'Sin categoria') AS category,
           round(sum(coalesce(predicted_units, 0)), 2) AS predicted_units, min(doc_id) AS first_seen
    FROM published_forecasts GROUP BY 1
)
SELECT row_number() OVER (ORDER BY predicted_units DESC, first_seen)::INT AS row_no, category, predicted_units FROM sums
