-- Completed-cart revenue per category and month.
SELECT p.category, strftime(e.cart_date AT TIME ZONE 'UTC', '%Y-%m') AS month, round(sum(e.cart_value), 2)::DOUBLE AS revenue
FROM cart_events e JOIN products p ON e.product_id = p.product_id WHERE e.abandoned = 0
GROUP BY 1, 2 ORDER BY 2, 1 NULLS FIRST
