SELECT a.cart_id, a.customer_id, a.product_id, a.cart_date, a.cart_value,
       (SELECT min(b.cart_date) FROM cart_events b
        WHERE b.abandoned = 0 AND b.customer_id = a.customer_id AND b.product_id = a.product_id
          AND b.cart_date > a.cart_date) AS recovered_at
FROM cart_events a
WHERE a.abandoned = 1
