WITH each_cell AS (
    SELECT feed, generate_subscripts(cells, 1)::INT AS field_no, unnest(cells) AS cell, unnest(integers) AS whole,
           unnest(doubles) AS number, unnest(dates) AS day
    FROM landing_cells
)
SELECT feed, field_no, count(*) - count(cell) AS null_cells, count(whole) AS integer_cells,
       count(number) - count(whole) AS double_cells, count(day) AS date_cells,
       count(cell) - count(number) - count(day) AS text_cells,
       CASE count(cell) WHEN 0 THEN 'string' WHEN count(whole) THEN 'bigint' WHEN count(number) THEN 'double'
            WHEN count(day) THEN 'date' ELSE 'string' END AS inferred_type,
       CASE greatest(integer_cells, double_cells, date_cells, text_cells) WHEN 0 THEN NULL
            WHEN integer_cells THEN 'integer' WHEN double_cells THEN 'double' WHEN date_cells THEN 'date'
            ELSE 'text' END AS main_kind
FROM each_cell GROUP BY feed, field_no
