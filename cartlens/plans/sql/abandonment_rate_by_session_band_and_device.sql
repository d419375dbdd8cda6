SELECT c.device, CASE WHEN e.session_minutes < 5 THEN '01: <5' WHEN e.session_minutes < 15 THEN '02: 5-15'
                      WHEN e.session_minutes < 30 THEN '03: 15-30' ELSE '04: 30+' END AS session_band,
       count(*) AS total_carts, CAST(sum(e.abandoned) AS BIGINT) AS abandoned_carts,
       round(CAST(100 * sum(e.abandoned) AS DECIMAL(38, 12)) / count(*), 2)::DOUBLE AS abandonment_pct
FROM cart_events e JOIN customers c USING (customer_id) GROUP BY ALL ORDER BY 1, 2
