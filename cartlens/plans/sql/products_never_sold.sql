-- Catalog products in no completed cart.
SELECT p.product_id, p.product_name, p.category, p.price,
       (SELECT count(*) FROM cart_events e WHERE e.product_id = p.product_id) AS carts
FROM products p WHERE NOT EXISTS (SELECT 1 FROM cart_events e WHERE e.product_id = p.product_id AND e.abandoned = 0)
