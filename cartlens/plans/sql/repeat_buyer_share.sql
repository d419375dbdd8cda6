-- Share of buying customers with two or more purchases.
WITH per AS (
  SELECT customer_id, count(DISTINCT cart_id) + count(*) FILTER (WHERE cart_id IS NULL) AS purchases
  FROM cart_events WHERE abandoned = 0 AND customer_id IS NOT NULL GROUP BY 1
)
SELECT count(*) AS buyers, count(*) FILTER (WHERE purchases >= 2) AS repeat_buyers,
       CASE WHEN (count(*)) <> 0 THEN ((20000 * (count(*) FILTER (WHERE purchases >= 2))::HUGEINT + (count(*))) // (2 * (count(*))))::DOUBLE / 100 END AS repeat_pct
FROM per
