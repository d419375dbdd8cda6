-- Carts and customers per month, first-month customers versus returning.
WITH r AS (SELECT customer_id, strftime(cart_date AT TIME ZONE 'UTC', '%Y-%m') AS month FROM cart_events WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(month) AS fm FROM r GROUP BY 1)
SELECT month, count(*) FILTER (WHERE month = fm) AS new_customer_carts, count(*) FILTER (WHERE month <> fm) AS returning_customer_carts,
       count(DISTINCT customer_id) FILTER (WHERE month = fm) AS new_customers,
       count(DISTINCT customer_id) FILTER (WHERE month <> fm) AS returning_customers
FROM r JOIN f USING (customer_id) GROUP BY 1 ORDER BY 1
