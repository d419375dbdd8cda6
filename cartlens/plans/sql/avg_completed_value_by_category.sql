-- Completed carts and their exact mean value per category.
SELECT p.category, count(*) AS completed_carts,
       CASE WHEN count(e.cart_value) > 0 THEN sign(sum(e.cart_value)) * ((2 * abs(sum(e.cart_value) * 100)::HUGEINT + count(e.cart_value)) // (2 * count(e.cart_value)))::DOUBLE / 100 END AS avg_cart_value
FROM cart_events e JOIN products p ON e.product_id = p.product_id WHERE e.abandoned = 0
GROUP BY p.category ORDER BY avg_cart_value DESC NULLS LAST, category NULLS FIRST
