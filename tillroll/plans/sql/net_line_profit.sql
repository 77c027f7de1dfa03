-- Profit of each live line after its share of the order's discount and shipping.
WITH orders AS (SELECT DISTINCT order_id, coalesce(discount_pct, 0) AS pct, coalesce(shipping_cost, 0) AS shipping
  FROM order_headers WHERE status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')),
lines AS (SELECT DISTINCT item_id, order_id, product_id, line_total, line_cost FROM order_items WHERE line_total > 0),
sums AS (SELECT lines.*, pct, CAST(shipping * 100 AS HUGEINT) AS shipping,
    CAST(100 * sum(line_total) OVER (PARTITION BY order_id ORDER BY item_id) AS HUGEINT) AS running,
    CAST(100 * sum(line_total) OVER (PARTITION BY order_id) AS HUGEINT) AS total
  FROM lines JOIN orders USING (order_id)),
-- Whole cents: half a unit is added before dividing.
cents AS (SELECT *, (CAST(100 * pct AS HUGEINT) * running + 5000) // 10000 AS discounted,
    (2 * shipping * running + total) // (2 * total) AS shipped FROM sums),
shares AS (SELECT *, discounted - lag(discounted, 1, 0) OVER w AS discount, shipped - lag(shipped, 1, 0) OVER w AS share
  FROM cents WINDOW w AS (PARTITION BY order_id ORDER BY item_id))
SELECT item_id, order_id, product_id, line_total, CAST(discount * 0.01 AS DECIMAL(38,2)) AS order_discount,
       CAST(share * 0.01 AS DECIMAL(38,2)) AS shipping_share,
       CAST(line_total - line_cost - CAST((discount + share) * 0.01 AS DECIMAL(18,2)) AS DECIMAL(38,2)) AS net_profit
FROM shares
