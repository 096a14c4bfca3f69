WITH sales AS (
    FROM daily_sales WHERE sale_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_date, store_id, product_id ORDER BY record_id DESC) = 1
), weather AS (
    SELECT sale_date, store_id, avg_temp, rain_mm FROM store_weather WHERE sale_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_date, store_id ORDER BY record_id DESC) = 1
), offers AS (
    SELECT * EXCLUDE (record_id) FROM promotions WHERE sale_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_date, product_id ORDER BY record_id DESC) = 1
), happenings AS (
    SELECT * EXCLUDE (record_id) FROM city_events WHERE sale_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_date, city ORDER BY record_id DESC) = 1
), lagged AS (
    SELECT *, coalesce(lag(units_sold, 7) OVER series, 0) AS lag_7,
           coalesce(avg(units_sold) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) AS mean_7
    FROM sales WINDOW series AS (PARTITION BY store_id, product_id ORDER BY sale_date)
), feature_rows AS (
    SELECT lagged.*, avg_temp, coalesce(rain_mm, 0) AS rain_mm, coalesce(promo_active, 0) AS promo_active,
           coalesce(discount, 0) AS discount, event_name, coalesce(event_impact, 0) AS event_impact,
           year(sale_date)::INT AS sale_year, month(sale_date)::INT AS sale_month,
           (dayofweek(sale_date) + 1)::INT AS day_of_week, (isodow(sale_date) >= 6)::INT AS is_weekend
    FROM lagged
    LEFT JOIN weather USING (sale_date, store_id)
    LEFT JOIN offers USING (sale_date, product_id)
    LEFT JOIN happenings USING (sale_date, city)
), factors AS (
    SELECT *, 1 + 1.7 * discount AS promo_factor,
           CASE WHEN category = 'drinks' AND avg_temp > 24 THEN 1 + 0.025 * (avg_temp - 24)
                WHEN category = 'bazaar' THEN 1 + 0.035 * least(rain_mm, 20)
                WHEN category IN ('bakery', 'sweets') AND avg_temp < 12 THEN 1.08
                ELSE 1 END AS weather_factor,
           CASE WHEN category = 'drinks' AND sale_month BETWEEN 6 AND 9 THEN 1.35
                WHEN category = 'drinks' AND sale_month IN (12, 1, 2) THEN 0.92
                WHEN category = 'sweets' AND sale_month = 12 THEN 2.70
                WHEN category = 'sweets' THEN if(sale_month IN (11, 1), 1.45, 0.65)
                WHEN category = 'bazaar' THEN if(sale_month BETWEEN 4 AND 9, 0.80, 1.65)
                WHEN category = 'fruit' THEN if(sale_month BETWEEN 5 AND 8, 1.20, 0.95)
                WHEN category = 'frozen' AND sale_month BETWEEN 6 AND 8 THEN 1.12
                ELSE 1 END::DOUBLE AS seasonal_factor
    FROM feature_rows
), label_counts AS (
    SELECT field_name, label, count(units_sold) FILTER (sale_date < DATE '2025-10-01') AS train_rows
    FROM (SELECT *, unnest(['product_id', 'store_id', 'category']) AS field_name,
                 unnest([product_id, store_id, category]) AS label FROM sales)
    GROUP BY ALL
), indexed_labels AS (
    SELECT * EXCLUDE (is_indexed),
           if(is_indexed, row_number() OVER (PARTITION BY field_name, is_indexed ORDER BY train_rows DESC, label) - 1,
              count(*) FILTER (is_indexed) OVER (PARTITION BY field_name)) AS label_index
    FROM (SELECT *, label IS NOT NULL AND train_rows > 0 AS is_indexed FROM label_counts)
), scores AS (
    FROM model_scores
    QUALIFY row_number() OVER (PARTITION BY model, sale_date, store_id, product_id ORDER BY record_id DESC) = 1
        AND isfinite(prediction)
), pairs AS (
    SELECT scores.*, units_sold, prediction - units_sold AS error,
           coalesce(list_position(['random_forest', 'boosted_trees', 'linear'], model), 4) AS precedence
    FROM scores JOIN sales USING (sale_date, store_id, product_id) WHERE units_sold IS NOT NULL
), winner AS (
    SELECT model FROM pairs GROUP BY model, precedence
    ORDER BY list_avg(list_sort(list(error * error))), precedence, model LIMIT 1
), peak_stock AS (
    SELECT store_id, product_id, max(stock_on_hand) AS stock_on_hand FROM sales GROUP BY ALL
), last_stock AS (
    SELECT store_id, product_id, stock_on_hand, sale_date AS stock_date FROM sales WHERE stock_on_hand IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY sale_date DESC) = 1
), first_week AS (
    FROM published_forecasts QUALIFY sale_date - min(sale_date) OVER () < 7
), week_demand AS (
    SELECT store_id, product_id, category, sum(coalesce(predicted_units, 0)) AS demand_7d FROM first_week GROUP BY ALL
), orders_due AS (
    SELECT *, round(1.20 * demand_7d) AS target_stock,
           if(target_stock > stock_on_hand, target_stock - stock_on_hand, 0) AS reorder_units,
           if(reorder_units > 0.55 * demand_7d, 'ALTA', if(reorder_units > 0, 'MEDIA', 'BAJA')) AS priority
    FROM week_demand LEFT JOIN peak_stock USING (store_id, product_id)
), judged_requests AS (
    SELECT DISTINCT *,
           CASE WHEN endpoint NOT IN ('forecasts', 'product_forecasts', 'replenishment', 'metrics', 'demand_summary')
                    THEN 'unknown_endpoint'
                WHEN endpoint = 'product_forecasts' AND coalesce(product_id, '') = '' THEN 'missing_product'
                WHEN endpoint = 'replenishment' AND priority NOT IN ('ALTA', 'MEDIA', 'BAJA') THEN 'bad_priority'
                WHEN endpoint = 'replenishment' AND row_limit NOT BETWEEN 1 AND 500 THEN 'bad_limit'
                WHEN endpoint LIKE '%forecasts' AND row_limit NOT BETWEEN 1 AND 1000 THEN 'bad_limit'
                ELSE 'ok' END AS verdict,
           CASE WHEN verdict <> 'ok' OR endpoint = 'demand_summary' THEN NULL WHEN endpoint = 'metrics' THEN 20
                ELSE coalesce(row_limit, 100) END AS effective_limit
    FROM api_requests
), line_cells AS (
    SELECT *, if(regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+'),
                 [nullif(trim(if(field[2] = '"', replace(field[3:-2], '""', '"'), field[2:]), ' '), '')
                  FOR field IN regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^",]*)')], NULL) AS cells
    FROM (SELECT 'landing' AS origin, * FROM landing_lines UNION ALL SELECT 'result', * FROM result_lines)
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
), line_values AS (
    SELECT *,
           [if(regexp_full_match(cell, '[+-]?[0-9]+'), try_cast(cell AS BIGINT), NULL) FOR cell IN cells] AS integers,
           [if(regexp_full_match(cell, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(try_cast(cell AS DOUBLE)), try_cast(cell AS DOUBLE), NULL) FOR cell IN cells] AS doubles,
           [if(regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND cell >= '0001', try_cast(cell AS DATE), NULL)
            FOR cell IN cells] AS dates
    FROM line_cells
), landing_cells AS (
    FROM line_values WHERE origin = 'landing'
), result_cells AS (
    FROM line_values WHERE origin = 'result'
), feed_rules (feed, width, key_at, integer_at, integer_bits, double_at) AS (
    VALUES ('sales', 11, [2, 5], [8, 11], 64, [9, 10]), ('weather', 5, [2], [], 64, [4, 5]),
           ('promotions', 5, [2], [3], 32, [4]), ('events', 4, [2], [], 64, [4])
), checked_lines AS (
    SELECT *, CASE
        WHEN len(cells) IS DISTINCT FROM width THEN 'bad_shape'
        WHEN dates[1] IS NULL THEN 'bad_date'
        WHEN len([n FOR n IN key_at IF cells[n] IS NULL]) > 0 THEN 'missing_key'
        WHEN len([n FOR n IN double_at IF cells[n] IS NOT NULL AND doubles[n] IS NULL]) > 0 THEN 'bad_number'
        WHEN len([n FOR n IN integer_at
                  IF cells[n] IS NOT NULL AND coalesce(integers[n] >> (integer_bits - 1), 1) NOT IN (0, -1)]) > 0
            THEN 'bad_number' END AS reason
    FROM landing_cells JOIN feed_rules USING (feed)
), delivered_sales AS (
    SELECT line_id, dates[1] AS sale_date, cells[2] AS store_id, cells[3] AS store_name, cells[4] AS city,
           cells[5] AS product_id, cells[6] AS product_name, cells[7] AS category, integers[8] AS units_sold,
           doubles[9] AS unit_price, doubles[10] AS revenue, integers[11] AS stock_on_hand
    FROM checked_lines WHERE feed = 'sales' AND reason IS NULL
)
