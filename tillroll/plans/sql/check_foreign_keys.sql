-- Orphan references per declared foreign key; NULL references pass.
SELECT 'products' AS "table", 'category_id' AS columns, 'categories' AS parent,
       CAST((SELECT COUNT(*) FROM products x WHERE x.category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM categories p WHERE p.category_id = x.category_id)) AS BIGINT) AS violations
UNION ALL
SELECT 'products' AS "table", 'supplier_id' AS columns, 'suppliers' AS parent,
       CAST((SELECT COUNT(*) FROM products x WHERE x.supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM suppliers p WHERE p.supplier_id = x.supplier_id)) AS BIGINT) AS violations
UNION ALL
SELECT 'product_supplier' AS "table", 'product_id' AS columns, 'products' AS parent,
       CAST((SELECT COUNT(*) FROM product_supplier x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = x.product_id)) AS BIGINT) AS violations
UNION ALL
SELECT 'product_supplier' AS "table", 'supplier_id' AS columns, 'suppliers' AS parent,
       CAST((SELECT COUNT(*) FROM product_supplier x WHERE x.supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM suppliers p WHERE p.supplier_id = x.supplier_id)) AS BIGINT) AS violations
UNION ALL
SELECT 'order_headers' AS "table", 'customer_id' AS columns, 'customers' AS parent,
       CAST((SELECT COUNT(*) FROM order_headers x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers p WHERE p.customer_id = x.customer_id)) AS BIGINT) AS violations
UNION ALL
SELECT 'order_headers' AS "table", 'employee_id' AS columns, 'employees' AS parent,
       CAST((SELECT COUNT(*) FROM order_headers x WHERE x.employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees p WHERE p.employee_id = x.employee_id)) AS BIGINT) AS violations
UNION ALL
SELECT 'order_items' AS "table", 'order_id' AS columns, 'order_headers' AS parent,
       CAST((SELECT COUNT(*) FROM order_items x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers p WHERE p.order_id = x.order_id)) AS BIGINT) AS violations
UNION ALL
SELECT 'order_items' AS "table", 'product_id' AS columns, 'products' AS parent,
       CAST((SELECT COUNT(*) FROM order_items x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = x.product_id)) AS BIGINT) AS violations
