-- Exact median and 90th percentile of shipping days per order month.
WITH oh AS (SELECT DISTINCT order_id, status, customer_id, order_date, payment_type FROM order_headers
            WHERE status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')),
oi AS (SELECT DISTINCT item_id, order_id, product_id, quantity, discount_pct, line_total, line_cost FROM order_items),
lines AS (SELECT oi.*, oh.customer_id, oh.order_date, oh.payment_type FROM oi JOIN oh ON oi.order_id = oh.order_id)
, d AS (SELECT DISTINCT order_id, order_date, shipped_date FROM order_headers WHERE order_date IS NOT NULL AND shipped_date IS NOT NULL)
SELECT strftime(order_date, '%Y-%m') AS year_month, CAST(COUNT(*) AS BIGINT) AS orders, CAST(round(quantile_cont(CAST(shipped_date - order_date AS DECIMAL(20,4)), 0.5), 1) AS DECIMAL(38,1)) AS p50_days, CAST(round(quantile_cont(CAST(shipped_date - order_date AS DECIMAL(20,4)), 0.9), 1) AS DECIMAL(38,1)) AS p90_days FROM d GROUP BY 1 ORDER BY 1
