-- Each distinct line marked clean or quarantined with its reasons in a fixed order.
WITH oi AS (SELECT DISTINCT item_id, order_id, product_id, quantity, line_total, line_cost FROM order_items),
r AS (
  SELECT oi.*, concat_ws(',',
           CASE WHEN NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.order_id = oi.order_id) THEN 'unknown_order' END,
           CASE WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = oi.product_id) THEN 'unknown_product' END,
           CASE WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity' END,
           CASE WHEN line_total IS NULL OR line_cost IS NULL THEN 'missing_amount' END) AS reasons
  FROM oi)
SELECT item_id, order_id, product_id, CASE WHEN reasons = '' THEN 'clean' ELSE 'quarantined' END AS state, reasons
FROM r
ORDER BY item_id
