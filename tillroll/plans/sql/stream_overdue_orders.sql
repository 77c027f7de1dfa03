-- Orders that had not left 14 days after they were placed, as of the latest change of any order.
WITH log AS (SELECT order_id, lower(trim(status)) AS status, changed_at
  FROM status_history WHERE status IS NOT NULL AND changed_at IS NOT NULL),
orders AS (SELECT order_id, min(changed_at) FILTER (WHERE status = 'pending') AS placed_at,
    min(changed_at) FILTER (WHERE status IN ('shipped', 'delivered', 'cancelled', 'returned')) AS left_at
  FROM log GROUP BY order_id)
SELECT order_id, placed_at, placed_at + INTERVAL 14 DAY AS deadline, left_at FROM orders
WHERE placed_at + INTERVAL 14 DAY < (SELECT max(changed_at) FROM log) AND (left_at IS NULL OR left_at > placed_at + INTERVAL 14 DAY)
