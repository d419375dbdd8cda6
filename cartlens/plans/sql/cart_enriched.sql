-- Every cart row with its customer and product attributes.
SELECT e.cart_id, e.customer_id, e.product_id, e.cart_date, CAST(e.cart_date AT TIME ZONE 'UTC' AS DATE) AS cart_day,
       e.cart_value, e.items_in_cart, e.session_minutes, e.traffic_source, e.abandoned, e.loaded_at,
       c.age, c.gender, c.city, c.device, p.product_name, p.category
FROM cart_events e LEFT JOIN customers c ON e.customer_id = c.customer_id LEFT JOIN products p ON e.product_id = p.product_id
