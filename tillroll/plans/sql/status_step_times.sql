-- How often orders go from one status to another, and how long it takes.
WITH changes AS (SELECT DISTINCT change_id, order_id, lower(trim(status)) AS status, changed_at
  FROM status_history WHERE status IS NOT NULL AND changed_at IS NOT NULL),
steps AS (SELECT order_id, status AS from_status, lead(status) OVER w AS to_status,
    date_diff('second', changed_at, lead(changed_at) OVER w) / 3600.0::DOUBLE AS hours
  FROM changes WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, change_id))
SELECT from_status, to_status, count(*) AS steps, count(DISTINCT order_id) AS orders,
       CAST(round(count(*) / CAST(sum(count(*)) OVER (PARTITION BY from_status) AS DOUBLE), 6) AS DECIMAL(38,6)) AS share,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM steps WHERE to_status IS NOT NULL GROUP BY from_status, to_status
