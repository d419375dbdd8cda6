-- Registered customers who never started a cart.
SELECT c.* FROM customers c WHERE NOT EXISTS (SELECT 1 FROM cart_events e WHERE e.customer_id = c.customer_id)
