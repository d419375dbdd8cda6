-- First-touch channel of each customer.
SELECT customer_id, first_cart_at, first_traffic_source, carts FROM (
  SELECT customer_id, cart_date AS first_cart_at, traffic_source AS first_traffic_source,
         count(*) OVER (PARTITION BY customer_id) AS carts,
         row_number() OVER (PARTITION BY customer_id ORDER BY cart_date, cart_id NULLS LAST, traffic_source NULLS LAST) AS r
  FROM cart_events WHERE customer_id IS NOT NULL) WHERE r = 1
