-- Abandonment rate per items_in_cart value.
SELECT items_in_cart, count(*) AS total_carts, sum(abandoned) AS abandoned_carts, CASE WHEN (count(*)) <> 0 THEN ((20000 * (sum(abandoned))::HUGEINT + (count(*))) // (2 * (count(*))))::DOUBLE / 100 END AS abandonment_pct
FROM cart_events GROUP BY 1 ORDER BY 1 NULLS FIRST
