-- The latest status change of every order and how many changes it has had.
WITH changes AS (SELECT DISTINCT change_id, order_id, status, changed_at FROM status_history
                 WHERE status IS NOT NULL AND changed_at IS NOT NULL),
placed AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) AS place,
                  COUNT(*) OVER (PARTITION BY order_id) AS changes FROM changes)
SELECT order_id, status, changed_at, changes FROM placed WHERE place = 1
