-- Primary-key violations: rows with a NULL key part plus rows whose key repeats.
SELECT 'categories' AS "table", 'category_id' AS columns,
       CAST(coalesce((SELECT SUM(n) FROM (SELECT COUNT(*) AS n, bool_or(category_id IS NULL) AS has_null FROM categories GROUP BY category_id) g
                      WHERE has_null OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'suppliers' AS "table", 'supplier_id' AS columns,
       CAST(coalesce((SELECT SUM(n) FROM (SELECT COUNT(*) AS n, bool_or(supplier_id IS NULL) AS has_null FROM suppliers GROUP BY supplier_id) g
                      WHERE has_null OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'products' AS "table", 'product_id' AS columns,
       CAST(coalesce((SELECT SUM(n) FROM (SELECT COUNT(*) AS n, bool_or(product_id IS NULL) AS has_null FROM products GROUP BY product_id) g
                      WHERE has_null OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'product_supplier' AS "table", 'product_id,supplier_id' AS columns,
       CAST(coalesce((SELECT SUM(n) FROM (SELECT COUNT(*) AS n, bool_or(product_id IS NULL OR supplier_id IS NULL) AS has_null FROM product_supplier GROUP BY product_id, supplier_id) g
                      WHERE has_null OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'customers' AS "table", 'customer_id' AS columns,
       CAST(coalesce((SELECT SUM(n) FROM (SELECT COUNT(*) AS n, bool_or(customer_id IS NULL) AS has_null FROM customers GROUP BY customer_id) g
                      WHERE has_null OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'employees' AS "table", 'employee_id' AS columns,
       CAST(coalesce((SELECT SUM(n) FROM (SELECT COUNT(*) AS n, bool_or(employee_id IS NULL) AS has_null FROM employees GROUP BY employee_id) g
                      WHERE has_null OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'order_headers' AS "table", 'order_id' AS columns,
       CAST(coalesce((SELECT SUM(n) FROM (SELECT COUNT(*) AS n, bool_or(order_id IS NULL) AS has_null FROM order_headers GROUP BY order_id) g
                      WHERE has_null OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'order_items' AS "table", 'item_id' AS columns,
       CAST(coalesce((SELECT SUM(n) FROM (SELECT COUNT(*) AS n, bool_or(item_id IS NULL) AS has_null FROM order_items GROUP BY item_id) g
                      WHERE has_null OR n > 1), 0) AS BIGINT) AS violations
