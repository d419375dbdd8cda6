-- Monthly revenue and its running total.
SELECT month, round(revenue, 2)::DOUBLE AS revenue, round(sum(revenue) OVER (ORDER BY month), 2)::DOUBLE AS running_revenue
FROM (SELECT strftime(cart_date AT TIME ZONE 'UTC', '%Y-%m') AS month, sum(cart_value) AS revenue FROM cart_events WHERE abandoned = 0 GROUP BY 1) ORDER BY month
