-- Per device, the split of completed-cart revenue across categories.
WITH g AS (
  SELECT c.device, p.category, sum(e.cart_value) AS revenue
  FROM cart_events e JOIN customers c ON e.customer_id = c.customer_id JOIN products p ON e.product_id = p.product_id
  WHERE e.abandoned = 0 GROUP BY 1, 2
), w AS (SELECT *, sum(revenue) OVER (PARTITION BY device) AS dev FROM g)
SELECT device, category, round(revenue, 2)::DOUBLE AS revenue, CASE WHEN ((dev * 100)::HUGEINT) <> 0 THEN sign((revenue * 100)::HUGEINT) * sign((dev * 100)::HUGEINT) * ((2 * abs(10000 * ((revenue * 100)::HUGEINT)::HUGEINT) + abs((dev * 100)::HUGEINT)) // (2 * abs((dev * 100)::HUGEINT)))::DOUBLE / 100 END AS share_within_device_pct
FROM w ORDER BY device NULLS FIRST, category NULLS FIRST
