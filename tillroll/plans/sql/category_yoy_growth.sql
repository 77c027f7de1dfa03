-- Live revenue per category and year with growth against the previous year.
WITH oh AS (SELECT DISTINCT order_id, status, customer_id, order_date, payment_type FROM order_headers
            WHERE status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')),
oi AS (SELECT DISTINCT item_id, order_id, product_id, quantity, discount_pct, line_total, line_cost FROM order_items),
lines AS (SELECT oi.*, oh.customer_id, oh.order_date, oh.payment_type FROM oi JOIN oh ON oi.order_id = oh.order_id)
, y AS (SELECT c.name AS category, CAST(year(order_date) AS INTEGER) AS year, SUM(line_total) AS rev FROM lines l JOIN products p ON l.product_id = p.product_id JOIN categories c ON p.category_id = c.category_id WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT a.category, a.year, CAST(round(a.rev, 2) AS DECIMAL(38,2)) AS revenue, CAST(round(b.rev, 2) AS DECIMAL(38,2)) AS prev_revenue, CAST(round(CAST(a.rev - b.rev AS DOUBLE) / NULLIF(CAST(b.rev AS DOUBLE), 0), 6) AS DECIMAL(38,6)) AS growth FROM y a LEFT JOIN y b ON a.category = b.category AND a.year = b.year + 1 ORDER BY a.category, a.year
