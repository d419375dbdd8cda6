-- One row per cart key, the first loaded version winning.
SELECT cart_id, customer_id, product_id, cart_date, cart_value, items_in_cart, session_minutes, traffic_source, abandoned, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY cart_id ORDER BY loaded_at, cart_value NULLS LAST, abandoned NULLS LAST,
         items_in_cart NULLS LAST, customer_id NULLS LAST, product_id NULLS LAST, cart_date NULLS LAST,
         session_minutes NULLS LAST, traffic_source COLLATE "binary" NULLS LAST) AS r
  FROM cart_events WHERE cart_id IS NOT NULL) WHERE r = 1
UNION ALL
SELECT * FROM cart_events WHERE cart_id IS NULL
