WITH records AS (
    SELECT feed, line_id, cells, doubles[if(feed = 'forecasts', 5, 7)] AS units, CASE feed
        WHEN 'forecasts' THEN list_count(cells[1:5]) = 5 AND list_count(doubles[5:7]) = list_count(cells[5:7])
        WHEN 'metrics' THEN cells[1] IS NOT NULL AND list_count(doubles[2:4]) = 3
        ELSE list_count(cells) = 8 AND list_count(doubles[4:7]) = 4 END AS is_valid
    FROM result_cells WHERE len(cells) <= if(feed = 'metrics', 5, 8)
), matches AS (
    SELECT request_id, line_id, units, effective_limit, endpoint = 'demand_summary' AS is_summary,
           if(is_summary, units IS NOT NULL, is_valid) AS is_usable,
           is_usable AND row_number() OVER (PARTITION BY request_id, is_usable ORDER BY line_id) <= effective_limit AS is_served
    FROM judged_requests JOIN records ON feed = if(endpoint IN ('metrics', 'replenishment'), endpoint, 'forecasts')
    WHERE verdict = 'ok' AND CASE endpoint
        WHEN 'forecasts' THEN coalesce(store_id, '') IN ('', cells[2]) AND coalesce(product_id, '') IN ('', cells[3])
            AND coalesce(category, '') IN ('', cells[4])
        WHEN 'product_forecasts' THEN product_id = cells[3]
        WHEN 'replenishment' THEN priority IS NULL OR priority = cells[8]
        ELSE true END
), answers AS (
    SELECT request_id, list(line_id ORDER BY line_id) FILTER (is_served) AS ids,
           sum(units) FILTER (is_served OR is_summary) AS units, count(*) FILTER (NOT is_usable) AS withheld
    FROM matches GROUP BY request_id
)
SELECT request_id, endpoint,
       if(verdict = 'ok' AND endpoint = 'product_forecasts' AND ids IS NULL, 'not_found', verdict) AS status,
       coalesce(ids, []) AS line_ids, coalesce(units, 0) AS served_units, coalesce(withheld, 0) AS withheld_rows
FROM judged_requests LEFT JOIN answers USING (request_id)
