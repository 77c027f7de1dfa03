-- Orders whose header, lines, status log and returns contradict each other.
WITH log AS (SELECT order_id, change_id, lower(trim(status)) AS status, changed_at, CAST(changed_at AS DATE) AS day
  FROM status_history WHERE status IS NOT NULL AND changed_at IS NOT NULL),
latest AS (SELECT order_id, arg_max(status, (changed_at, change_id)) AS status FROM log GROUP BY order_id),
headers AS (SELECT DISTINCT order_id, lower(trim(status)) AS status, shipped_date FROM order_headers),
lines AS (SELECT DISTINCT item_id, order_id, quantity FROM order_items),
sent_back AS (SELECT item_id, sum(quantity) AS units FROM item_returns GROUP BY item_id)
SELECT order_id, 'status_differs' AS issue FROM headers h JOIN latest l USING (order_id) WHERE h.status <> l.status
UNION ALL
SELECT order_id, 'shipped_date_differs' FROM headers WHERE shipped_date IS NOT NULL
  AND order_id IN (SELECT order_id FROM log WHERE status = 'shipped')
  AND (order_id, shipped_date) NOT IN (SELECT (order_id, day) FROM log WHERE status = 'shipped')
UNION ALL
SELECT order_id, 'no_lines' FROM headers WHERE order_id NOT IN (SELECT order_id FROM order_items)
UNION ALL
SELECT DISTINCT order_id, 'over_returned' FROM headers JOIN lines USING (order_id) JOIN sent_back USING (item_id) WHERE units > quantity
UNION ALL
SELECT DISTINCT order_id, 'returned_undelivered' FROM headers JOIN lines USING (order_id) JOIN item_returns r USING (item_id)
  LEFT JOIN (SELECT order_id, min(day) AS day FROM log WHERE status = 'delivered' GROUP BY order_id) d USING (order_id)
  WHERE returned_at IS NOT NULL AND (d.day IS NULL OR d.day > returned_at)
