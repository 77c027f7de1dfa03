-- NULLs in each required non-key column.
SELECT 'categories' AS "table", 'name' AS columns, CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) AS violations FROM categories
UNION ALL
SELECT 'suppliers' AS "table", 'name' AS columns, CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) AS violations FROM suppliers
UNION ALL
SELECT 'products' AS "table", 'name' AS columns, CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) AS violations FROM products
UNION ALL
SELECT 'products' AS "table", 'sku' AS columns, CAST(COUNT(*) FILTER (WHERE sku IS NULL) AS BIGINT) AS violations FROM products
UNION ALL
SELECT 'products' AS "table", 'unit_cost' AS columns, CAST(COUNT(*) FILTER (WHERE unit_cost IS NULL) AS BIGINT) AS violations FROM products
UNION ALL
SELECT 'products' AS "table", 'unit_price' AS columns, CAST(COUNT(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS violations FROM products
UNION ALL
SELECT 'customers' AS "table", 'first_name' AS columns, CAST(COUNT(*) FILTER (WHERE first_name IS NULL) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS "table", 'last_name' AS columns, CAST(COUNT(*) FILTER (WHERE last_name IS NULL) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS "table", 'email' AS columns, CAST(COUNT(*) FILTER (WHERE email IS NULL) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'employees' AS "table", 'name' AS columns, CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) AS violations FROM employees
UNION ALL
SELECT 'order_headers' AS "table", 'order_date' AS columns, CAST(COUNT(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS violations FROM order_headers
UNION ALL
SELECT 'order_items' AS "table", 'quantity' AS columns, CAST(COUNT(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS violations FROM order_items
UNION ALL
SELECT 'order_items' AS "table", 'unit_price' AS columns, CAST(COUNT(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS violations FROM order_items
