-- Live orders, revenue and order share per payment type and month.
WITH oh AS (SELECT DISTINCT order_id, status, customer_id, order_date, payment_type FROM order_headers
            WHERE status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')),
oi AS (SELECT DISTINCT item_id, order_id, product_id, quantity, discount_pct, line_total, line_cost FROM order_items),
lines AS (SELECT oi.*, oh.customer_id, oh.order_date, oh.payment_type FROM oi JOIN oh ON oi.order_id = oh.order_id)
SELECT year_month, payment_type, CAST(n AS BIGINT) AS orders, CAST(round(rev, 2) AS DECIMAL(38,2)) AS revenue, CAST(round(CAST(n AS DOUBLE) / NULLIF(CAST(SUM(n) OVER (PARTITION BY year_month) AS DOUBLE), 0), 6) AS DECIMAL(38,6)) AS share FROM (SELECT strftime(order_date, '%Y-%m') AS year_month, payment_type, COUNT(DISTINCT order_id) AS n, SUM(line_total) AS rev FROM lines GROUP BY 1, 2) g ORDER BY year_month NULLS FIRST, payment_type NULLS FIRST
