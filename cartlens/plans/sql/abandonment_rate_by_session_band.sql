-- Abandonment rate within each session-length band.
SELECT CASE WHEN session_minutes < 5 THEN '01: <5' WHEN session_minutes < 15 THEN '02: 5-15'
            WHEN session_minutes < 30 THEN '03: 15-30' ELSE '04: 30+' END AS session_band,
       count(*) AS total_carts, sum(abandoned) AS abandoned_carts, CASE WHEN (count(*)) <> 0 THEN ((20000 * (sum(abandoned))::HUGEINT + (count(*))) // (2 * (count(*))))::DOUBLE / 100 END AS abandonment_pct
FROM cart_events GROUP BY 1 ORDER BY 1
