-- Share of live revenue held by the top 1, 5, 10, 20 and 50 percent of customers.
WITH oh AS (SELECT DISTINCT order_id, status, customer_id, order_date, payment_type FROM order_headers
            WHERE status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')),
oi AS (SELECT DISTINCT item_id, order_id, product_id, quantity, discount_pct, line_total, line_cost FROM order_items),
lines AS (SELECT oi.*, oh.customer_id, oh.order_date, oh.payment_type FROM oi JOIN oh ON oi.order_id = oh.order_id)
, c AS (SELECT customer_id, SUM(line_total) AS rev FROM lines WHERE customer_id IS NOT NULL GROUP BY customer_id),
r AS (SELECT rev, row_number() OVER (ORDER BY rev DESC NULLS LAST) AS pos, COUNT(*) OVER () AS n FROM c),
p AS (SELECT unnest([1, 5, 10, 20, 50]) AS top_pct)
SELECT CAST(p.top_pct AS INTEGER) AS top_pct, CAST(ceil(p.top_pct * (SELECT COUNT(*) FROM c) / 100.0) AS BIGINT) AS customers, CAST(round(SUM(r.rev), 2) AS DECIMAL(38,2)) AS revenue, CAST(round(CAST(SUM(r.rev) AS DOUBLE) / NULLIF(CAST((SELECT SUM(rev) FROM c) AS DOUBLE), 0), 6) AS DECIMAL(38,6)) AS share FROM p LEFT JOIN r ON r.pos <= ceil(p.top_pct * r.n / 100.0) GROUP BY p.top_pct ORDER BY 1
