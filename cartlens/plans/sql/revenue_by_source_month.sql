-- Completed carts and revenue per traffic_source and month.
SELECT traffic_source, strftime(cart_date AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS completed_carts, round(sum(cart_value), 2)::DOUBLE AS revenue
FROM cart_events WHERE abandoned = 0 GROUP BY 1, 2 ORDER BY 2, 1 NULLS FIRST
