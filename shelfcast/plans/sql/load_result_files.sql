WITH feeds (feed, width) AS (VALUES ('forecasts', 8), ('metrics', 5), ('replenishment', 8)),
per_line AS (
    SELECT feed, line_id, coalesce(len(cells) <= width, false) AS loaded, width - list_count(cells) AS blanks,
           list_count(integers) AS wholes,
           len([cell FOR cell IN cells
                IF regexp_full_match(cell, '[+-]?([0-9]+[.][0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')]) AS floats,
           width - blanks - wholes - floats AS texts
    FROM feeds LEFT JOIN result_cells USING (feed)
)
SELECT feed, count(line_id) FILTER (loaded) AS loaded_rows, count(line_id) FILTER (NOT loaded) AS rejected_rows,
       sum(if(loaded, blanks, 0))::BIGINT AS null_cells, sum(if(loaded, wholes, 0))::BIGINT AS integer_cells,
       sum(if(loaded, floats, 0))::BIGINT AS float_cells, sum(if(loaded, texts, 0))::BIGINT AS text_cells
FROM per_line GROUP BY feed
