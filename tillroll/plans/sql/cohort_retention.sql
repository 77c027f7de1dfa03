-- Share of each first-order cohort ordering 0, 1, 2 ... months later.
WITH oh AS (SELECT DISTINCT order_id, status, customer_id, order_date, payment_type FROM order_headers
            WHERE status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')),
oi AS (SELECT DISTINCT item_id, order_id, product_id, quantity, discount_pct, line_total, line_cost FROM order_items),
lines AS (SELECT oi.*, oh.customer_id, oh.order_date, oh.payment_type FROM oi JOIN oh ON oi.order_id = oh.order_id)
, cm AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, MIN(month) AS cohort_month FROM cm GROUP BY customer_id),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM f GROUP BY cohort_month),
a AS (SELECT f.cohort_month, CAST((year(cm.month) - year(f.cohort_month)) * 12 + month(cm.month) - month(f.cohort_month) AS INTEGER) AS months_since, COUNT(*) AS active FROM cm JOIN f ON cm.customer_id = f.customer_id GROUP BY 1, 2)
SELECT a.cohort_month, a.months_since, CAST(a.active AS BIGINT) AS active_customers, CAST(s.cohort_size AS BIGINT) AS cohort_size, CAST(round(CAST(a.active AS DOUBLE) / NULLIF(CAST(s.cohort_size AS DOUBLE), 0), 6) AS DECIMAL(38,6)) AS retention FROM a JOIN s ON a.cohort_month = s.cohort_month ORDER BY 1, 2
