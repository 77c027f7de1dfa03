-- Every declared key and rule of the eight tables with its violation count.
SELECT 'categories' AS "table", 'primary_key' AS rule, 'category_id' AS columns,
       CAST(coalesce((SELECT SUM(n) FROM (SELECT COUNT(*) AS n, bool_or(category_id IS NULL) AS has_null FROM categories GROUP BY category_id) g
                      WHERE has_null OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'suppliers' AS "table", 'primary_key' AS rule, 'supplier_id' AS columns,
       CAST(coalesce((SELECT SUM(n) FROM (SELECT COUNT(*) AS n, bool_or(supplier_id IS NULL) AS has_null FROM suppliers GROUP BY supplier_id) g
                      WHERE has_null OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'products' AS "table", 'primary_key' AS rule, 'product_id' AS columns,
       CAST(coalesce((SELECT SUM(n) FROM (SELECT COUNT(*) AS n, bool_or(product_id IS NULL) AS has_null FROM products GROUP BY product_id) g
                      WHERE has_null OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'product_supplier' AS "table", 'primary_key' AS rule, 'product_id,supplier_id' AS columns,
       CAST(coalesce((SELECT SUM(n) FROM (SELECT COUNT(*) AS n, bool_or(product_id IS NULL OR supplier_id IS NULL) AS has_null FROM product_supplier GROUP BY product_id, supplier_id) g
                      WHERE has_null OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'customers' AS "table", 'primary_key' AS rule, 'customer_id' AS columns,
       CAST(coalesce((SELECT SUM(n) FROM (SELECT COUNT(*) AS n, bool_or(customer_id IS NULL) AS has_null FROM customers GROUP BY customer_id) g
                      WHERE has_null OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'employees' AS "table", 'primary_key' AS rule, 'employee_id' AS columns,
       CAST(coalesce((SELECT SUM(n) FROM (SELECT COUNT(*) AS n, bool_or(employee_id IS NULL) AS has_null FROM employees GROUP BY employee_id) g
                      WHERE has_null OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'order_headers' AS "table", 'primary_key' AS rule, 'order_id' AS columns,
       CAST(coalesce((SELECT SUM(n) FROM (SELECT COUNT(*) AS n, bool_or(order_id IS NULL) AS has_null FROM order_headers GROUP BY order_id) g
                      WHERE has_null OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'order_items' AS "table", 'primary_key' AS rule, 'item_id' AS columns,
       CAST(coalesce((SELECT SUM(n) FROM (SELECT COUNT(*) AS n, bool_or(item_id IS NULL) AS has_null FROM order_items GROUP BY item_id) g
                      WHERE has_null OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'categories', 'unique', 'name',
       CAST(coalesce((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM categories WHERE name IS NOT NULL GROUP BY name) g WHERE n > 1), 0) AS BIGINT)
UNION ALL
SELECT 'products', 'unique', 'sku',
       CAST(coalesce((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM products WHERE sku IS NOT NULL GROUP BY sku) g WHERE n > 1), 0) AS BIGINT)
UNION ALL
SELECT 'customers', 'unique', 'email',
       CAST(coalesce((SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM customers WHERE email IS NOT NULL GROUP BY email) g WHERE n > 1), 0) AS BIGINT)
UNION ALL
SELECT 'products', 'foreign_key', 'category_id',
       CAST((SELECT COUNT(*) FROM products x WHERE x.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categories p WHERE p.category_id = x.category_id)) AS BIGINT)
UNION ALL
SELECT 'products', 'foreign_key', 'supplier_id',
       CAST((SELECT COUNT(*) FROM products x WHERE x.supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM suppliers p WHERE p.supplier_id = x.supplier_id)) AS BIGINT)
UNION ALL
SELECT 'product_supplier', 'foreign_key', 'product_id',
       CAST((SELECT COUNT(*) FROM product_supplier x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = x.product_id)) AS BIGINT)
UNION ALL
SELECT 'product_supplier', 'foreign_key', 'supplier_id',
       CAST((SELECT COUNT(*) FROM product_supplier x WHERE x.supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM suppliers p WHERE p.supplier_id = x.supplier_id)) AS BIGINT)
UNION ALL
SELECT 'order_headers', 'foreign_key', 'customer_id',
       CAST((SELECT COUNT(*) FROM order_headers x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = x.customer_id)) AS BIGINT)
UNION ALL
SELECT 'order_headers', 'foreign_key', 'employee_id',
       CAST((SELECT COUNT(*) FROM order_headers x WHERE x.employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees p WHERE p.employee_id = x.employee_id)) AS BIGINT)
UNION ALL
SELECT 'order_items', 'foreign_key', 'order_id',
       CAST((SELECT COUNT(*) FROM order_items x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers p WHERE p.order_id = x.order_id)) AS BIGINT)
UNION ALL
SELECT 'order_items', 'foreign_key', 'product_id',
       CAST((SELECT COUNT(*) FROM order_items x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = x.product_id)) AS BIGINT)
UNION ALL
SELECT 'categories', 'not_null', 'name', CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) FROM categories
UNION ALL
SELECT 'suppliers', 'not_null', 'name', CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) FROM suppliers
UNION ALL
SELECT 'products', 'not_null', 'name', CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) FROM products
UNION ALL
SELECT 'products', 'not_null', 'sku', CAST(COUNT(*) FILTER (WHERE sku IS NULL) AS BIGINT) FROM products
UNION ALL
SELECT 'products', 'not_null', 'unit_cost', CAST(COUNT(*) FILTER (WHERE unit_cost IS NULL) AS BIGINT) FROM products
UNION ALL
SELECT 'products', 'not_null', 'unit_price', CAST(COUNT(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) FROM products
UNION ALL
SELECT 'customers', 'not_null', 'first_name', CAST(COUNT(*) FILTER (WHERE first_name IS NULL) AS BIGINT) FROM customers
UNION ALL
SELECT 'customers', 'not_null', 'last_name', CAST(COUNT(*) FILTER (WHERE last_name IS NULL) AS BIGINT) FROM customers
UNION ALL
SELECT 'customers', 'not_null', 'email', CAST(COUNT(*) FILTER (WHERE email IS NULL) AS BIGINT) FROM customers
UNION ALL
SELECT 'employees', 'not_null', 'name', CAST(COUNT(*) FILTER (WHERE name IS NULL) AS BIGINT) FROM employees
UNION ALL
SELECT 'order_headers', 'not_null', 'order_date', CAST(COUNT(*) FILTER (WHERE order_date IS NULL) AS BIGINT) FROM order_headers
UNION ALL
SELECT 'order_items', 'not_null', 'quantity', CAST(COUNT(*) FILTER (WHERE quantity IS NULL) AS BIGINT) FROM order_items
UNION ALL
SELECT 'order_items', 'not_null', 'unit_price', CAST(COUNT(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) FROM order_items
UNION ALL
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
