-- When each order in the status log was placed, shipped, delivered and returned.
WITH steps AS (SELECT order_id,
  min(changed_at) FILTER (WHERE lower(trim(status)) = 'pending') AS placed_at,
  min(changed_at) FILTER (WHERE lower(trim(status)) = 'shipped') AS shipped_at,
  min(changed_at) FILTER (WHERE lower(trim(status)) = 'delivered') AS delivered_at,
  min(changed_at) FILTER (WHERE lower(trim(status)) = 'returned') AS returned_at
  FROM status_history GROUP BY order_id)
SELECT *, date_diff('second', placed_at, delivered_at) / 3600.0::DOUBLE AS hours_to_deliver,
       date_diff('second', delivered_at, returned_at) / 3600.0::DOUBLE AS hours_to_return FROM steps
