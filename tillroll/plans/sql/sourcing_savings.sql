-- Per product, the cheapest other supplier that delivers no later than the present one, and its saving in 2024.
WITH offers AS (SELECT p.product_id, o.supplier_id, o.unit_cost,
    row_number() OVER (PARTITION BY p.product_id ORDER BY o.unit_cost, o.lead_time_days, o.supplier_id) AS place
  FROM products p JOIN suppliers own ON own.supplier_id = p.supplier_id
  JOIN product_supplier o ON o.product_id = p.product_id AND o.supplier_id <> p.supplier_id AND o.lead_time_days <= own.lead_time_days
  JOIN suppliers s ON s.supplier_id = o.supplier_id
  WHERE o.unit_cost IS NOT NULL),
sold AS (SELECT product_id, sum(quantity) AS units FROM (SELECT DISTINCT item_id, product_id, quantity FROM order_items WHERE order_id IN
    (SELECT order_id FROM order_headers WHERE status NOT IN ('Cancelled', 'Returned') AND order_date BETWEEN DATE '2024-01-02' AND DATE '2024-12-31'))
  GROUP BY product_id)
SELECT p.product_id, CAST(coalesce(units, 0) AS BIGINT) AS units, o.supplier_id AS best_supplier_id, o.unit_cost AS best_cost,
       CAST((p.unit_cost - o.unit_cost) * CAST(coalesce(units, 0) AS BIGINT) AS DECIMAL(38,2)) AS saving
FROM products p LEFT JOIN offers o ON o.product_id = p.product_id AND place = 1 LEFT JOIN sold ON sold.product_id = p.product_id
