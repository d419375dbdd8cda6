-- Abandonment rate by device, channel, both and overall.
WITH j AS (SELECT c.device, e.traffic_source, e.abandoned FROM cart_events e JOIN customers c ON e.customer_id = c.customer_id)
SELECT CASE grouping(device, traffic_source) WHEN 0 THEN 'device_source' WHEN 1 THEN 'device' WHEN 2 THEN 'source' ELSE 'all' END AS level,
       device, traffic_source, count(*) AS total_carts, sum(abandoned) AS abandoned_carts, CASE WHEN (count(*)) <> 0 THEN ((20000 * (sum(abandoned))::HUGEINT + (count(*))) // (2 * (count(*))))::DOUBLE / 100 END AS abandonment_pct
FROM j GROUP BY CUBE (device, traffic_source)
