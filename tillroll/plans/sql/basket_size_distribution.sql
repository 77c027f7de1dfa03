-- Live orders by number of distinct products, with shares.
WITH oh AS (SELECT DISTINCT order_id, status, customer_id, order_date, payment_type FROM order_headers
            WHERE status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')),
oi AS (SELECT DISTINCT item_id, order_id, product_id, quantity, discount_pct, line_total, line_cost FROM order_items),
lines AS (SELECT oi.*, oh.customer_id, oh.order_date, oh.payment_type FROM oi JOIN oh ON oi.order_id = oh.order_id)
SELECT CAST(basket AS INTEGER) AS basket, CAST(COUNT(*) AS BIGINT) AS orders, CAST(round(CAST(COUNT(*) AS DOUBLE) / NULLIF(CAST(SUM(COUNT(*)) OVER () AS DOUBLE), 0), 6) AS DECIMAL(38,6)) AS share FROM (SELECT order_id, COUNT(DISTINCT product_id) AS basket FROM lines GROUP BY order_id) g GROUP BY basket ORDER BY basket
