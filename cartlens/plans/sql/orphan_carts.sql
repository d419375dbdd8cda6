-- Carts lost by the dimension joins, and their completed-cart revenue.
SELECT 'null_customer' AS reason, count(*) AS carts, coalesce(round(sum(cart_value) FILTER (WHERE abandoned = 0), 2), 0)::DOUBLE AS revenue
FROM cart_events WHERE customer_id IS NULL
UNION ALL
SELECT 'unknown_customer', count(*), coalesce(round(sum(cart_value) FILTER (WHERE abandoned = 0), 2), 0)::DOUBLE
FROM cart_events e WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = e.customer_id)
UNION ALL
SELECT 'null_product', count(*), coalesce(round(sum(cart_value) FILTER (WHERE abandoned = 0), 2), 0)::DOUBLE
FROM cart_events WHERE product_id IS NULL
UNION ALL
SELECT 'unknown_product', count(*), coalesce(round(sum(cart_value) FILTER (WHERE abandoned = 0), 2), 0)::DOUBLE
FROM cart_events e WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = e.product_id)
