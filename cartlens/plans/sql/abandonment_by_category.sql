-- Abandonment rate per product category.
WITH g AS (SELECT p.category, count(*) AS total_carts, sum(e.abandoned) AS abandoned_carts
           FROM cart_events e JOIN products p ON e.product_id = p.product_id GROUP BY 1),
t AS (SELECT sum(abandoned_carts) AS total FROM g)
SELECT category, total_carts, abandoned_carts, CASE WHEN (total_carts) <> 0 THEN ((20000 * (abandoned_carts)::HUGEINT + (total_carts)) // (2 * (total_carts)))::DOUBLE / 100 END AS abandonment_pct,
       CASE WHEN (t.total) <> 0 THEN ((20000 * (abandoned_carts)::HUGEINT + (t.total)) // (2 * (t.total)))::DOUBLE / 100 END AS share_of_abandoned_pct
FROM g, t ORDER BY abandonment_pct DESC NULLS LAST, category NULLS FIRST
