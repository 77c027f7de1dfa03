-- Rows whose non-NULL value of a unique column occurs more than once.
SELECT 'categories' AS "table", 'name' AS columns,
       CAST(coalesce((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM categories WHERE name IS NOT NULL GROUP BY name) g WHERE n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'products' AS "table", 'sku' AS columns,
       CAST(coalesce((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM products WHERE sku IS NOT NULL GROUP BY sku) g WHERE n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'customers' AS "table", 'email' AS columns,
       CAST(coalesce((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM customers WHERE email IS NOT NULL GROUP BY email) g WHERE n > 1), 0) AS BIGINT) AS violations
