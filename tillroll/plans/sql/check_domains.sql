-- Values outside their declared range, list, sign or length; NULL passes.
SELECT 'categories' AS "table", 'max_length' AS rule, 'name' AS columns, CAST(COUNT(*) FILTER (WHERE length(name) > 100) AS BIGINT) AS violations FROM categories
UNION ALL
SELECT 'suppliers' AS "table", 'rating_range' AS rule, 'rating' AS columns, CAST(COUNT(*) FILTER (WHERE rating NOT BETWEEN 1 AND 5) AS BIGINT) AS violations FROM suppliers
UNION ALL
SELECT 'suppliers' AS "table", 'max_length' AS rule, 'name' AS columns, CAST(COUNT(*) FILTER (WHERE length(name) > 150) AS BIGINT) AS violations FROM suppliers
UNION ALL
SELECT 'suppliers' AS "table", 'max_length' AS rule, 'country' AS columns, CAST(COUNT(*) FILTER (WHERE length(country) > 80) AS BIGINT) AS violations FROM suppliers
UNION ALL
SELECT 'products' AS "table", 'max_length' AS rule, 'name' AS columns, CAST(COUNT(*) FILTER (WHERE length(name) > 200) AS BIGINT) AS violations FROM products
UNION ALL
SELECT 'products' AS "table", 'max_length' AS rule, 'sku' AS columns, CAST(COUNT(*) FILTER (WHERE length(sku) > 50) AS BIGINT) AS violations FROM products
UNION ALL
SELECT 'customers' AS "table", 'tier_list' AS rule, 'loyalty_tier' AS columns, CAST(COUNT(*) FILTER (WHERE loyalty_tier NOT IN ('Bronze', 'Silver', 'Gold', 'Platinum')) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS "table", 'max_length' AS rule, 'first_name' AS columns, CAST(COUNT(*) FILTER (WHERE length(first_name) > 80) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS "table", 'max_length' AS rule, 'last_name' AS columns, CAST(COUNT(*) FILTER (WHERE length(last_name) > 80) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS "table", 'max_length' AS rule, 'email' AS columns, CAST(COUNT(*) FILTER (WHERE length(email) > 200) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS "table", 'max_length' AS rule, 'region' AS columns, CAST(COUNT(*) FILTER (WHERE length(region) > 50) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS "table", 'max_length' AS rule, 'channel' AS columns, CAST(COUNT(*) FILTER (WHERE length(channel) > 50) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'customers' AS "table", 'max_length' AS rule, 'loyalty_tier' AS columns, CAST(COUNT(*) FILTER (WHERE length(loyalty_tier) > 20) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'employees' AS "table", 'max_length' AS rule, 'name' AS columns, CAST(COUNT(*) FILTER (WHERE length(name) > 150) AS BIGINT) AS violations FROM employees
UNION ALL
SELECT 'employees' AS "table", 'max_length' AS rule, 'role' AS columns, CAST(COUNT(*) FILTER (WHERE length(role) > 80) AS BIGINT) AS violations FROM employees
UNION ALL
SELECT 'employees' AS "table", 'max_length' AS rule, 'region' AS columns, CAST(COUNT(*) FILTER (WHERE length(region) > 50) AS BIGINT) AS violations FROM employees
UNION ALL
SELECT 'order_headers' AS "table", 'status_list' AS rule, 'status' AS columns, CAST(COUNT(*) FILTER (WHERE status NOT IN ('Pending', 'Processing', 'Shipped', 'Delivered', 'Cancelled', 'Returned')) AS BIGINT) AS violations FROM order_headers
UNION ALL
SELECT 'order_headers' AS "table", 'max_length' AS rule, 'status' AS columns, CAST(COUNT(*) FILTER (WHERE length(status) > 30) AS BIGINT) AS violations FROM order_headers
UNION ALL
SELECT 'order_headers' AS "table", 'max_length' AS rule, 'payment_type' AS columns, CAST(COUNT(*) FILTER (WHERE length(payment_type) > 50) AS BIGINT) AS violations FROM order_headers
UNION ALL
SELECT 'order_headers' AS "table", 'max_length' AS rule, 'channel' AS columns, CAST(COUNT(*) FILTER (WHERE length(channel) > 50) AS BIGINT) AS violations FROM order_headers
UNION ALL
SELECT 'order_items' AS "table", 'positive_quantity' AS rule, 'quantity' AS columns, CAST(COUNT(*) FILTER (WHERE NOT (quantity > 0)) AS BIGINT) AS violations FROM order_items
