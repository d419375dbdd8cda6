-- Abandonment rate per customer city.
SELECT c.city, count(*) AS total_carts, sum(e.abandoned) AS abandoned_carts, CASE WHEN (count(*)) <> 0 THEN ((20000 * (sum(e.abandoned))::HUGEINT + (count(*))) // (2 * (count(*))))::DOUBLE / 100 END AS abandonment_pct
FROM cart_events e JOIN customers c ON e.customer_id = c.customer_id GROUP BY 1 ORDER BY abandonment_pct DESC NULLS LAST, city NULLS FIRST
