-- Each line repriced from its product's list price and cost and the line discount.
WITH oi AS (SELECT DISTINCT item_id, order_id, product_id, quantity, discount_pct FROM order_items),
priced AS (
  SELECT oi.item_id, oi.order_id, oi.product_id, oi.quantity,
         CAST(round(p.unit_price * (100 - oi.discount_pct) * 0.01, 2) AS DECIMAL(10,2)) AS unit_price,
         p.unit_cost
  FROM oi JOIN products p ON oi.product_id = p.product_id)
SELECT item_id, order_id, product_id, quantity, unit_price,
       CAST(unit_price * quantity AS DECIMAL(12,2)) AS line_total,
       CAST(unit_cost * quantity AS DECIMAL(12,2)) AS line_cost
FROM priced
ORDER BY item_id
