-- Live revenue per category and month against list value and cost at the prices in force on the order date.
WITH oh AS (SELECT DISTINCT order_id, status, order_date FROM order_headers
            WHERE status IS NOT NULL AND status NOT IN ('Cancelled', 'Returned')),
oi AS (SELECT DISTINCT item_id, order_id, product_id, quantity, discount_pct, line_total FROM order_items),
lines AS (SELECT oi.*, oh.order_date, c.name AS category, strftime(oh.order_date, '%Y-%m') AS year_month
          FROM oi JOIN oh ON oi.order_id = oh.order_id JOIN products p ON oi.product_id = p.product_id
          JOIN categories c ON p.category_id = c.category_id WHERE oh.order_date IS NOT NULL),
prices AS (SELECT product_id, valid_from, unit_price, unit_cost,
                  lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_until
           FROM (SELECT *, row_number() OVER (PARTITION BY product_id, valid_from ORDER BY price_id DESC) AS nth
                 FROM product_prices WHERE valid_from IS NOT NULL) WHERE nth = 1),
priced AS (SELECT l.*, r.unit_price, r.unit_cost,
                  l.line_total IS NOT NULL AND r.unit_price IS NOT NULL AND r.unit_cost IS NOT NULL AS complete
           FROM lines l LEFT JOIN prices r ON l.product_id = r.product_id AND l.order_date >= r.valid_from
                AND (r.valid_until IS NULL OR l.order_date < r.valid_until)),
g AS (SELECT category, year_month, count(*) FILTER (WHERE NOT complete) AS unpriced_lines,
             coalesce(sum(line_total) FILTER (WHERE complete), 0) AS revenue,
             coalesce(sum(quantity * unit_price) FILTER (WHERE complete), 0) AS list_value,
             coalesce(sum(quantity * unit_cost) FILTER (WHERE complete), 0) AS cost
      FROM priced GROUP BY category, year_month)
SELECT category, year_month, unpriced_lines, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(list_value AS DECIMAL(38,2)) AS list_value, CAST(cost AS DECIMAL(38,2)) AS cost,
       CAST(round(100 * CAST(list_value - revenue AS DOUBLE) / nullif(CAST(list_value AS DOUBLE), 0), 1) AS DECIMAL(38,1)) AS discount_pct,
       CAST(round(100 * CAST(revenue - cost AS DOUBLE) / nullif(CAST(revenue AS DOUBLE), 0), 1) AS DECIMAL(38,1)) AS margin_pct
FROM g ORDER BY category, year_month
