WITH days AS (
    SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS sale_date, city
    FROM (SELECT DISTINCT city FROM stores WHERE city IS NOT NULL)
)
SELECT sale_date, city,
       CASE WHEN strftime(sale_date, '%m-%d') >= '12-20' THEN 'Campana Navidad'
            WHEN strftime(sale_date, '%m-%d') BETWEEN '08-10' AND '08-17' AND city = 'Quorvana' THEN 'Feria local'
            ELSE 'Sin evento' END AS campaign_name,
       CASE campaign_name WHEN 'Campana Navidad' THEN 0.30 WHEN 'Feria local' THEN 0.35
            ELSE 0 END::DOUBLE AS campaign_impact,
       event_impact AS reported_impact
FROM days LEFT JOIN happenings USING (sale_date, city)
