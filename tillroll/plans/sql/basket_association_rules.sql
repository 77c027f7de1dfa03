-- Rules between products bought together in at least 20 live orders, with a confidence of 0.05 or more.
WITH oh AS (SELECT DISTINCT order_id FROM order_headers WHERE status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')),
b AS (SELECT DISTINCT oi.order_id, oi.product_id FROM order_items oi JOIN oh ON oi.order_id = oh.order_id),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
held AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
pairs AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
          FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT product_a, product_b, orders, CAST(round(orders / CAST(n.n AS DOUBLE), 6) AS DECIMAL(38,6)) AS support,
       CAST(round(orders / CAST(a.n AS DOUBLE), 6) AS DECIMAL(38,6)) AS confidence,
       CAST(round(CAST(orders AS DOUBLE) * n.n / (CAST(a.n AS DOUBLE) * c.n), 6) AS DECIMAL(38,6)) AS lift
FROM pairs, n, held a, held c WHERE a.product_id = product_a AND c.product_id = product_b AND orders >= 0.05 * a.n
