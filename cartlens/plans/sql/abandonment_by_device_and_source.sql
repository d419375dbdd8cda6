-- Abandonment rate per device and traffic_source.
SELECT c.device, e.traffic_source, count(*) AS total_carts, sum(e.abandoned) AS abandoned_carts,
       CASE WHEN (count(*)) <> 0 THEN ((20000 * (sum(e.abandoned))::HUGEINT + (count(*))) // (2 * (count(*))))::DOUBLE / 100 END AS abandonment_pct
FROM cart_events e JOIN customers c ON e.customer_id = c.customer_id GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
