-- Spread of each supplier's quoted costs relative to the products' own unit cost.
WITH oh AS (SELECT DISTINCT order_id, status, customer_id, order_date, payment_type FROM order_headers
            WHERE status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')),
oi AS (SELECT DISTINCT item_id, order_id, product_id, quantity, discount_pct, line_total, line_cost FROM order_items),
lines AS (SELECT oi.*, oh.customer_id, oh.order_date, oh.payment_type FROM oi JOIN oh ON oi.order_id = oh.order_id)
, q AS (SELECT ps.supplier_id, CAST(ps.unit_cost AS DOUBLE) / CAST(p.unit_cost AS DOUBLE) AS ratio FROM product_supplier ps JOIN products p ON ps.product_id = p.product_id WHERE ps.unit_cost IS NOT NULL AND p.unit_cost <> 0)
SELECT q.supplier_id, s.name AS supplier, CAST(COUNT(*) AS BIGINT) AS quotes, AVG(ratio) AS mean_ratio, stddev_samp(ratio) AS stddev_ratio, MIN(ratio) AS min_ratio, MAX(ratio) AS max_ratio FROM q JOIN suppliers s ON q.supplier_id = s.supplier_id GROUP BY q.supplier_id, s.name ORDER BY 1
