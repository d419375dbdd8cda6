-- Per customer with carts: counts, revenue and first and last cart.
SELECT customer_id, count(*) AS carts, count(*) FILTER (WHERE abandoned = 1) AS abandoned_carts,
       count(*) FILTER (WHERE abandoned = 0) AS completed_carts,
       coalesce(round(sum(cart_value) FILTER (WHERE abandoned = 0), 2), 0)::DOUBLE AS revenue,
       min(cart_date) AS first_cart_at, max(cart_date) AS last_cart_at
FROM cart_events WHERE customer_id IS NOT NULL GROUP BY customer_id
