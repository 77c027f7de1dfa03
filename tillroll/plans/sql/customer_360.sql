-- One profile row per customer with live orders, revenue, span, favourite category and recency.
WITH oh AS (SELECT DISTINCT order_id, status, customer_id, order_date, payment_type FROM order_headers
            WHERE status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')),
oi AS (SELECT DISTINCT item_id, order_id, product_id, quantity, discount_pct, line_total, line_cost FROM order_items),
lines AS (SELECT oi.*, oh.customer_id, oh.order_date, oh.payment_type FROM oi JOIN oh ON oi.order_id = oh.order_id)
, t AS (SELECT customer_id, COUNT(DISTINCT order_id) AS n, SUM(line_total) AS rev, MIN(order_date) AS f, MAX(order_date) AS l FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id),
cat AS (SELECT l.customer_id, c.name AS category, SUM(line_total) AS rev FROM lines l JOIN products p ON l.product_id = p.product_id JOIN categories c ON p.category_id = c.category_id WHERE l.customer_id IS NOT NULL GROUP BY 1, 2),
fav AS (SELECT customer_id, category FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY rev DESC NULLS LAST, category) AS r FROM cat) x WHERE r = 1)
SELECT cu.customer_id, cu.first_name || ' ' || cu.last_name AS customer_name, CAST(coalesce(t.n, 0) AS BIGINT) AS live_orders, CAST(round(CASE WHEN t.n IS NULL THEN 0 ELSE t.rev END, 2) AS DECIMAL(38,2)) AS ltv, t.f AS first_order, t.l AS last_order, fav.category AS favourite_category, CAST(DATE '2024-12-31' - t.l AS INTEGER) AS days_since_last FROM customers cu LEFT JOIN t ON cu.customer_id = t.customer_id LEFT JOIN fav ON cu.customer_id = fav.customer_id ORDER BY cu.customer_id
