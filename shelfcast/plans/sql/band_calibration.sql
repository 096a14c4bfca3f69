WITH misses AS (
    SELECT model, category, if(error = 0, 0, 100 * abs(error) / nullif(abs(prediction), 0)) AS miss,
           row_number() OVER (PARTITION BY model, category ORDER BY miss NULLS LAST) AS place,
           count(*) OVER (PARTITION BY model, category) AS pair_rows
    FROM pairs
)
SELECT model, category, coverage_percent, pair_rows, ceil(miss) AS margin_percent
FROM (SELECT *, unnest([50, 80, 95]) AS coverage_percent FROM misses)
WHERE place = (coverage_percent * pair_rows + 99) // 100
