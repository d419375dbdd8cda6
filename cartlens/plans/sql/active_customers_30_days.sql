-- Distinct customers with a cart on each calendar day or the 29 days before it.
WITH active AS (SELECT DISTINCT customer_id, CAST(cart_date AT TIME ZONE 'UTC' AS DATE) AS day FROM cart_events),
     span AS (SELECT min(day) AS first, max(day) AS last FROM active),
     calendar AS (SELECT CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT c.day, count(DISTINCT a.customer_id) AS active_customers
FROM calendar c LEFT JOIN active a ON a.day BETWEEN c.day - 29 AND c.day
GROUP BY c.day
