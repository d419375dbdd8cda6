-- Per UTC day: carts, abandoned, completed and revenue.
SELECT CAST(cart_date AT TIME ZONE 'UTC' AS DATE) AS cart_day, count(*) AS carts,
       count(*) FILTER (WHERE abandoned = 1) AS abandoned_carts, count(*) FILTER (WHERE abandoned = 0) AS completed_carts,
       coalesce(round(sum(cart_value) FILTER (WHERE abandoned = 0), 2), 0)::DOUBLE AS revenue
FROM cart_events GROUP BY 1 ORDER BY 1
