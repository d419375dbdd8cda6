-- Abandonment rate per customer age band.
SELECT CASE WHEN c.age BETWEEN 18 AND 24 THEN '18-24' WHEN c.age BETWEEN 25 AND 34 THEN '25-34'
            WHEN c.age BETWEEN 35 AND 44 THEN '35-44' WHEN c.age BETWEEN 45 AND 54 THEN '45-54'
            WHEN c.age BETWEEN 55 AND 64 THEN '55-64' WHEN c.age BETWEEN 65 AND 120 THEN '65+' ELSE 'unknown' END AS age_band,
       count(*) AS total_carts, sum(e.abandoned) AS abandoned_carts, CASE WHEN (count(*)) <> 0 THEN ((20000 * (sum(e.abandoned))::HUGEINT + (count(*))) // (2 * (count(*))))::DOUBLE / 100 END AS abandonment_pct
FROM cart_events e JOIN customers c ON e.customer_id = c.customer_id GROUP BY 1 ORDER BY 1
