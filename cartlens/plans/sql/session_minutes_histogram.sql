-- Carts and abandonment per whole-minute session length.
SELECT CASE WHEN session_minutes < 0 THEN -1 WHEN session_minutes > 120 THEN 121 ELSE session_minutes END::BIGINT AS bucket,
       count(*) AS carts, count(*) FILTER (WHERE abandoned = 1) AS abandoned_carts,
       CASE WHEN (count(*)) <> 0 THEN ((20000 * (count(*) FILTER (WHERE abandoned = 1))::HUGEINT + (count(*))) // (2 * (count(*))))::DOUBLE / 100 END AS abandonment_pct
FROM cart_events GROUP BY 1 ORDER BY 1 NULLS FIRST
