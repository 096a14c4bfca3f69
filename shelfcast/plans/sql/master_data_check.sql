WITH problems AS (
    SELECT sales.*, 'unknown_store' AS problem FROM sales ANTI JOIN stores USING (store_id)
    UNION ALL SELECT sales.*, 'unknown_product' FROM sales ANTI JOIN products USING (product_id)
    UNION ALL SELECT sales.*, 'city_differs' FROM sales JOIN stores USING (store_id)
        WHERE sales.city IS DISTINCT FROM stores.city
    UNION ALL SELECT sales.*, 'category_differs' FROM sales JOIN products USING (product_id)
        WHERE sales.category IS DISTINCT FROM products.category
)
SELECT store_id, product_id, problem, count(*) AS sale_rows, min(sale_date) AS first_date, max(sale_date) AS last_date
FROM problems GROUP BY ALL
