-- Pairs of products bought together in at least 20 live orders.
WITH oh AS (SELECT DISTINCT order_id, status, customer_id, order_date, payment_type FROM order_headers
            WHERE status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')),
oi AS (SELECT DISTINCT item_id, order_id, product_id, quantity, discount_pct, line_total, line_cost FROM order_items),
lines AS (SELECT oi.*, oh.customer_id, oh.order_date, oh.payment_type FROM oi JOIN oh ON oi.order_id = oh.order_id)
, b AS (SELECT DISTINCT order_id, product_id FROM lines)
SELECT a.product_id AS product_a, c.product_id AS product_b, CAST(COUNT(*) AS BIGINT) AS orders, CAST(round(CAST(COUNT(*) AS DOUBLE) / NULLIF(CAST((SELECT COUNT(DISTINCT order_id) FROM b) AS DOUBLE), 0), 6) AS DECIMAL(38,6)) AS support FROM b a JOIN b c ON a.order_id = c.order_id AND a.product_id < c.product_id GROUP BY 1, 2 HAVING COUNT(*) >= 20 ORDER BY 1, 2
