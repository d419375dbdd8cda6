-- Cart rows beyond three interquartile ranges from the quartiles, and negative values.
WITH q AS (SELECT quantile_cont(cart_value::DOUBLE, 0.25) AS q1, quantile_cont(cart_value::DOUBLE, 0.75) AS q3 FROM cart_events)
SELECT cart_id, customer_id, cart_value,
       CASE WHEN cart_value < 0 THEN 'low' WHEN cart_value::DOUBLE < q1 - 3 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
FROM cart_events, q
WHERE cart_value < 0 OR cart_value::DOUBLE < q1 - 3 * (q3 - q1) OR cart_value::DOUBLE > q3 + 3 * (q3 - q1)
