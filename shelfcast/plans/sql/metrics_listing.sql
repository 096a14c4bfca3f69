SELECT row_number() OVER (ORDER BY line_id)::INT AS row_no, cells[1] AS model, doubles[2] AS mae, doubles[3] AS rmse,
       doubles[4] AS r2, NULL::VARCHAR AS status
FROM result_cells WHERE feed = 'metrics' AND cells[1] IS NOT NULL AND list_count(doubles[2:4]) = 3 QUALIFY row_no <= 20
