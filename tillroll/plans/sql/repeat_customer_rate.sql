-- Per month: ordering customers and those who ordered in an earlier month.
WITH oh AS (SELECT DISTINCT order_id, status, customer_id, order_date, payment_type FROM order_headers
            WHERE status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')),
oi AS (SELECT DISTINCT item_id, order_id, product_id, quantity, discount_pct, line_total, line_cost FROM order_items),
lines AS (SELECT oi.*, oh.customer_id, oh.order_date, oh.payment_type FROM oi JOIN oh ON oi.order_id = oh.order_id)
, cm AS (SELECT DISTINCT customer_id, date_trunc('month', order_date) AS month FROM lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, MIN(month) AS first_month FROM cm GROUP BY customer_id)
SELECT strftime(cm.month, '%Y-%m') AS year_month, CAST(COUNT(*) AS BIGINT) AS customers, CAST(COUNT(*) FILTER (WHERE cm.month > f.first_month) AS BIGINT) AS returning, CAST(round(CAST(COUNT(*) FILTER (WHERE cm.month > f.first_month) AS DOUBLE) / NULLIF(CAST(COUNT(*) AS DOUBLE), 0), 6) AS DECIMAL(38,6)) AS rate FROM cm JOIN f ON cm.customer_id = f.customer_id GROUP BY 1 ORDER BY 1
