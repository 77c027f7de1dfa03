-- The wide sales rows of live orders (the default dashboard filter).
WITH oh AS (SELECT DISTINCT order_id, order_date, status, channel, customer_id, employee_id FROM order_headers),
oi AS (SELECT DISTINCT item_id, order_id, product_id, quantity, line_total, line_cost FROM order_items),
sales AS (
  SELECT oi.item_id, oi.order_id, oh.order_date, oh.status, oh.channel AS order_channel,
         cu.customer_id, cu.first_name || ' ' || cu.last_name AS customer_name,
         cu.region AS customer_region, cu.channel AS customer_channel, cu.loyalty_tier,
         e.employee_id, e.name AS employee_name, e.region AS employee_region,
         p.product_id, p.name AS product_name, c.name AS category, s.name AS supplier,
         oi.quantity, oi.line_total, oi.line_cost,
         CAST(oi.line_total - oi.line_cost AS DECIMAL(13,2)) AS profit
  FROM oi JOIN oh ON oi.order_id = oh.order_id
  JOIN customers cu ON oh.customer_id = cu.customer_id
  JOIN employees e ON oh.employee_id = e.employee_id
  JOIN products p ON oi.product_id = p.product_id
  JOIN categories c ON p.category_id = c.category_id
  JOIN suppliers s ON p.supplier_id = s.supplier_id),
live AS (SELECT * FROM sales WHERE status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned'))
SELECT * FROM live ORDER BY item_id
