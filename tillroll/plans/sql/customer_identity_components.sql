-- Customer records linked by a shared email (trimmed, lower-cased) or by a
-- shared first name, last name (both trimmed) and registration date, taken
-- transitively. Every record is tied to the smallest record of each key it
-- holds (a star per key), and reachability over those ties gives the identity.
WITH RECURSIVE keys AS (
    SELECT customer_id, 'email:' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS k
    FROM customers WHERE email IS NOT NULL
    UNION
    SELECT customer_id, 'name:' || to_json([regexp_replace(first_name, '^\s+|\s+$', '', 'g'),
                                            regexp_replace(last_name, '^\s+|\s+$', '', 'g'),
                                            CAST(registered_at AS VARCHAR)])
    FROM customers
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND registered_at IS NOT NULL
),
hubs AS (SELECT k, MIN(customer_id) AS hub FROM keys GROUP BY k),
ties AS (
    SELECT keys.customer_id AS a, hubs.hub AS b FROM keys JOIN hubs USING (k)
    UNION
    SELECT hubs.hub, keys.customer_id FROM keys JOIN hubs USING (k)
),
reach (a, b) AS (
    SELECT a, b FROM ties
    UNION
    SELECT reach.a, ties.b FROM reach JOIN ties ON reach.b = ties.a
),
identity AS (SELECT a AS customer_id, MIN(b) AS identity_id FROM reach GROUP BY a),
sizes AS (SELECT identity_id, COUNT(*) AS size FROM identity GROUP BY identity_id)
SELECT customer_id, identity_id, CAST(size AS BIGINT) AS size
FROM identity JOIN sizes USING (identity_id)
WHERE size >= 2
ORDER BY customer_id
