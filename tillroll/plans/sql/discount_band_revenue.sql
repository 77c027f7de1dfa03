-- Live lines, units, revenue and profit per line discount level.
WITH oh AS (SELECT DISTINCT order_id, status, customer_id, order_date, payment_type FROM order_headers
            WHERE status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')),
oi AS (SELECT DISTINCT item_id, order_id, product_id, quantity, discount_pct, line_total, line_cost FROM order_items),
lines AS (SELECT oi.*, oh.customer_id, oh.order_date, oh.payment_type FROM oi JOIN oh ON oi.order_id = oh.order_id)
SELECT discount_pct, CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(quantity) AS BIGINT) AS units, CAST(round(SUM(line_total), 2) AS DECIMAL(38,2)) AS revenue, CAST(round(SUM(line_total) - SUM(line_cost), 2) AS DECIMAL(38,2)) AS profit FROM lines GROUP BY discount_pct ORDER BY discount_pct NULLS FIRST
