-- Mean and longest gap between consecutive carts per customer.
WITH rows AS (
  SELECT DISTINCT customer_id, cart_id, cart_date FROM cart_events WHERE customer_id IS NOT NULL AND cart_id IS NOT NULL
  UNION ALL
  SELECT customer_id, cart_id, cart_date FROM cart_events WHERE customer_id IS NOT NULL AND cart_id IS NULL
), g AS (
  SELECT customer_id, epoch_us(cart_date) - lag(epoch_us(cart_date)) OVER (PARTITION BY customer_id ORDER BY cart_date) AS gap FROM rows
)
SELECT customer_id, count(gap) AS gaps, avg(gap) / 86400000000.0 AS mean_gap_days, max(gap) / 86400000000.0 AS max_gap_days
FROM g WHERE gap IS NOT NULL GROUP BY 1
