WITH each_cell AS (
    SELECT line_id, generate_subscripts(cells, 1)::INT AS field_no, unnest(cells) AS cell,
           unnest(integers) AS integer_value
    FROM result_cells
)
SELECT line_id, field_no,
       CASE WHEN cell IS NULL THEN 'empty' WHEN integer_value IS NOT NULL THEN 'integer'
            WHEN regexp_full_match(cell, '[+-]?([0-9]+[.][0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'float'
            ELSE 'text' END AS cell_kind,
       integer_value, if(cell_kind = 'float', try_cast(cell AS DOUBLE), NULL) AS float_value,
       if(cell_kind = 'text', cell, NULL) AS text_value
FROM each_cell
