-- Customers sharing an email after trimming white space and lower-casing.
WITH k AS (SELECT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key
           FROM customers WHERE email IS NOT NULL),
g AS (SELECT email_key, MIN(customer_id) AS group_id, COUNT(*) AS group_size FROM k GROUP BY email_key HAVING COUNT(*) > 1)
SELECT k.customer_id, g.group_id, k.email_key, CAST(g.group_size AS BIGINT) AS group_size
FROM k JOIN g ON k.email_key = g.email_key
ORDER BY customer_id
