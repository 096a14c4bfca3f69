SELECT landing_lines.feed, landing_lines.file_name, count(*) FILTER (width IS NULL) AS skipped_lines,
       count(width) FILTER (reason IS NULL) AS accepted_lines, count(reason) AS rejected_lines,
       max(dates[1]) FILTER (reason IS NULL) AS last_sale_date
FROM landing_lines LEFT JOIN checked_lines USING (line_id)
WHERE landing_lines.feed IN (SELECT feed FROM feed_rules) GROUP BY ALL
