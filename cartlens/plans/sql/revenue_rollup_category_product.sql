-- Revenue per product, per category and overall.
WITH j AS (SELECT p.category, p.product_id, e.cart_value FROM cart_events e JOIN products p ON e.product_id = p.product_id WHERE e.abandoned = 0)
SELECT 'product' AS level, category, product_id, round(sum(cart_value), 2)::DOUBLE AS revenue FROM j GROUP BY category, product_id
UNION ALL SELECT 'category', category, NULL, round(sum(cart_value), 2)::DOUBLE FROM j GROUP BY category
UNION ALL SELECT 'all', NULL, NULL, round(sum(cart_value), 2)::DOUBLE FROM j
