-- Dense line numbers in order of order id then item id.
WITH oi AS (SELECT DISTINCT item_id, order_id FROM order_items)
SELECT item_id, order_id, CAST(row_number() OVER (ORDER BY order_id, item_id) AS BIGINT) AS line_no
FROM oi
ORDER BY line_no
