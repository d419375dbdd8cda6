-- The ten customers with the highest completed-cart revenue.
SELECT position, customer_id, completed_carts, round(revenue, 2)::DOUBLE AS revenue FROM (
  SELECT customer_id, count(*) AS completed_carts, sum(cart_value) AS revenue,
         row_number() OVER (ORDER BY sum(cart_value) DESC NULLS LAST, customer_id)::BIGINT AS position
  FROM cart_events WHERE abandoned = 0 AND customer_id IS NOT NULL GROUP BY customer_id)
WHERE position <= 10 ORDER BY position
