-- Customers holding at least 1% of all cart rows.
WITH t AS (SELECT count(*) AS n FROM cart_events),
per AS (SELECT customer_id, count(*) AS carts, count(*) FILTER (WHERE abandoned = 1) AS ab
        FROM cart_events WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT customer_id, carts, CASE WHEN (t.n) <> 0 THEN ((20000 * (carts)::HUGEINT + (t.n)) // (2 * (t.n)))::DOUBLE / 100 END AS share_pct, CASE WHEN (carts) <> 0 THEN ((20000 * (ab)::HUGEINT + (carts)) // (2 * (carts)))::DOUBLE / 100 END AS abandonment_pct
FROM per, t WHERE carts * 100 >= t.n ORDER BY carts DESC, customer_id
