-- Share of shipped orders that took longer than the supplier's lead time.
WITH pairs AS (SELECT DISTINCT s.supplier_id, c.region, h.order_id, strftime(h.order_date, '%Y-%m') AS year_month,
                      h.shipped_date - h.order_date > s.lead_time_days AS late
  FROM order_headers h JOIN order_items i ON i.order_id = h.order_id JOIN products p ON p.product_id = i.product_id
  JOIN suppliers s ON s.supplier_id = p.supplier_id JOIN customers c ON c.customer_id = h.customer_id
  WHERE h.shipped_date IS NOT NULL AND h.order_date IS NOT NULL AND s.lead_time_days IS NOT NULL)
SELECT supplier_id, region, year_month, count(*) AS orders, count(*) FILTER (WHERE late) AS late_orders,
       CAST(round(count(*) FILTER (WHERE late) / CAST(count(*) AS DOUBLE), 6) AS DECIMAL(38,6)) AS late_rate
FROM pairs GROUP BY supplier_id, region, year_month
