-- Orders whose dates contradict each other or their customer or employee.
WITH o AS (SELECT DISTINCT order_id, order_date, shipped_date, customer_id, employee_id FROM order_headers),
j AS (SELECT o.*, c.registered_at, e.hire_date FROM o
      LEFT JOIN customers c ON o.customer_id = c.customer_id
      LEFT JOIN employees e ON o.employee_id = e.employee_id)
SELECT order_id, 'ship_before_order' AS anomaly, CAST(order_date - shipped_date AS INTEGER) AS days FROM j WHERE shipped_date < order_date
UNION ALL
SELECT order_id, 'order_before_registration', CAST(registered_at - order_date AS INTEGER) FROM j WHERE order_date < registered_at
UNION ALL
SELECT order_id, 'order_before_hire', CAST(hire_date - order_date AS INTEGER) FROM j WHERE order_date < hire_date
ORDER BY order_id, anomaly
