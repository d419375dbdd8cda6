-- The ten products with the highest completed-cart revenue.
SELECT position, product_id, product_name, category, round(revenue, 2)::DOUBLE AS revenue FROM (
  SELECT p.product_id, p.product_name, p.category, sum(e.cart_value) AS revenue,
         row_number() OVER (ORDER BY sum(e.cart_value) DESC NULLS LAST, p.product_id)::BIGINT AS position
  FROM cart_events e JOIN products p ON e.product_id = p.product_id WHERE e.abandoned = 0
  GROUP BY p.product_id, p.product_name, p.category)
WHERE position <= 10 ORDER BY position
