-- Each category's share of matched completed-cart revenue.
WITH g AS (SELECT p.category, sum(e.cart_value) AS revenue FROM cart_events e JOIN products p ON e.product_id = p.product_id
           WHERE e.abandoned = 0 GROUP BY 1),
t AS (SELECT sum(revenue) AS total FROM g)
SELECT category, round(revenue, 2)::DOUBLE AS revenue, CASE WHEN ((t.total * 100)::HUGEINT) <> 0 THEN sign((revenue * 100)::HUGEINT) * sign((t.total * 100)::HUGEINT) * ((2 * abs(10000 * ((revenue * 100)::HUGEINT)::HUGEINT) + abs((t.total * 100)::HUGEINT)) // (2 * abs((t.total * 100)::HUGEINT)))::DOUBLE / 100 END AS share_pct
FROM g, t ORDER BY revenue DESC NULLS LAST, category NULLS FIRST
