SELECT model, category, count(*) FILTER (units_sold < band[1]) AS below_rows,
       count(*) FILTER (units_sold BETWEEN band[1] AND band[2]) AS inside_rows,
       count(*) FILTER (units_sold > band[2]) AS above_rows, inside_rows / count(*) AS coverage
FROM (SELECT *, list_sort([round(prediction * 0.82), round(prediction * 1.18)]) AS band FROM pairs)
GROUP BY model, category
