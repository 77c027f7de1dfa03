-- Live lines, units, revenue, profit and revenue share per existing product.
WITH oh AS (SELECT DISTINCT order_id, status, customer_id, order_date, payment_type FROM order_headers
            WHERE status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')),
oi AS (SELECT DISTINCT item_id, order_id, product_id, quantity, discount_pct, line_total, line_cost FROM order_items),
lines AS (SELECT oi.*, oh.customer_id, oh.order_date, oh.payment_type FROM oi JOIN oh ON oi.order_id = oh.order_id)
SELECT product_id, CAST(n AS BIGINT) AS lines, CAST(u AS BIGINT) AS units, CAST(round(rev, 2) AS DECIMAL(38,2)) AS revenue, CAST(round(rev - cost, 2) AS DECIMAL(38,2)) AS profit, CAST(round(CAST(rev AS DOUBLE) / NULLIF(CAST(SUM(rev) OVER () AS DOUBLE), 0), 6) AS DECIMAL(38,6)) AS share FROM (SELECT l.product_id, COUNT(*) AS n, SUM(quantity) AS u, SUM(line_total) AS rev, SUM(line_cost) AS cost FROM lines l WHERE l.product_id IN (SELECT product_id FROM products) GROUP BY l.product_id) g ORDER BY product_id
