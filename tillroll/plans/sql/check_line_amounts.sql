-- Lines whose stored total differs from unit price times quantity.
WITH oi AS (SELECT DISTINCT item_id, unit_price, quantity, line_total FROM order_items)
SELECT item_id, line_total, CAST(unit_price * quantity AS DECIMAL(22,2)) AS expected,
       CAST(line_total - unit_price * quantity AS DECIMAL(23,2)) AS difference
FROM oi
WHERE line_total IS NOT NULL AND line_total <> unit_price * quantity
ORDER BY item_id
