-- Product-limit estimate of how long abandoned carts stay lost, per session band.
WITH lost AS (
  SELECT session_minutes, cart_date,
         (SELECT min(b.cart_date) FROM cart_events b
          WHERE b.abandoned = 0 AND b.customer_id = a.customer_id AND b.product_id = a.product_id AND b.cart_date > a.cart_date) AS recovered_at
  FROM cart_events a WHERE abandoned = 1 AND customer_id IS NOT NULL AND product_id IS NOT NULL
), waits AS (
  SELECT CASE WHEN session_minutes < 5 THEN '01: <5' WHEN session_minutes < 15 THEN '02: 5-15'
              WHEN session_minutes < 30 THEN '03: 15-30' ELSE '04: 30+' END AS session_band,
         (epoch_us(coalesce(recovered_at, (SELECT max(cart_date) FROM cart_events))) - epoch_us(cart_date)) // 86400000000 AS wait_days,
         recovered_at IS NOT NULL AS recovered
  FROM lost
), days AS (
  SELECT session_band, wait_days, count(*) AS carts, count(*) FILTER (WHERE recovered) AS recovered FROM waits GROUP BY 1, 2
), risk AS (
  SELECT session_band, wait_days, recovered, CAST(sum(carts) OVER (PARTITION BY session_band ORDER BY wait_days DESC) AS BIGINT) AS at_risk FROM days
)
SELECT session_band, wait_days, at_risk, recovered,
       product(1 - recovered / at_risk) OVER (PARTITION BY session_band ORDER BY wait_days) AS lost_share
FROM risk WHERE recovered > 0
