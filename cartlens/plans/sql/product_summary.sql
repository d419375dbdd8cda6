-- Per product with carts: carts, abandonment, units and revenue.
SELECT e.product_id, p.category, count(*) AS carts, CASE WHEN (count(*)) <> 0 THEN ((20000 * (count(*) FILTER (WHERE e.abandoned = 1))::HUGEINT + (count(*))) // (2 * (count(*))))::DOUBLE / 100 END AS abandonment_pct,
       coalesce(sum(e.items_in_cart) FILTER (WHERE e.abandoned = 0), 0)::BIGINT AS units_sold,
       coalesce(round(sum(e.cart_value) FILTER (WHERE e.abandoned = 0), 2), 0)::DOUBLE AS revenue
FROM cart_events e LEFT JOIN products p ON e.product_id = p.product_id
WHERE e.product_id IS NOT NULL GROUP BY e.product_id, p.category
