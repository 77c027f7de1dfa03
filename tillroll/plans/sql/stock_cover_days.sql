-- Days of stock left per product at the live sales rate of the last 90 days.
WITH oh AS (SELECT DISTINCT order_id, status, customer_id, order_date, payment_type FROM order_headers
            WHERE status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')),
oi AS (SELECT DISTINCT item_id, order_id, product_id, quantity, discount_pct, line_total, line_cost FROM order_items),
lines AS (SELECT oi.*, oh.customer_id, oh.order_date, oh.payment_type FROM oi JOIN oh ON oi.order_id = oh.order_id)
, u AS (SELECT product_id, SUM(quantity) AS units FROM lines WHERE order_date BETWEEN DATE '2024-10-03' AND DATE '2024-12-31' GROUP BY product_id)
SELECT p.product_id, p.stock_qty, CAST(coalesce(u.units, 0) AS BIGINT) AS units, CASE WHEN coalesce(u.units, 0) > 0 AND p.stock_qty IS NOT NULL THEN CAST(CAST(sign(p.stock_qty) * ((2 * abs(CAST(p.stock_qty AS HUGEINT)) * 900 + u.units) // (2 * u.units)) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(38,1)) END AS cover_days FROM products p LEFT JOIN u ON p.product_id = u.product_id ORDER BY p.product_id
