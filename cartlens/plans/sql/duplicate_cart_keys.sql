-- Cart keys stored on more than one row.
SELECT cart_id, count(*) AS rows,
       count(DISTINCT (customer_id, product_id, cart_date, cart_value, items_in_cart, session_minutes, traffic_source, abandoned)) AS distinct_versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM cart_events WHERE cart_id IS NOT NULL GROUP BY cart_id HAVING count(*) >= 2
