-- Exact quartiles of session length per abandoned flag value.
SELECT abandoned, count(*) AS carts, quantile_cont(session_minutes, 0.25) AS p25, quantile_cont(session_minutes, 0.5) AS median,
       quantile_cont(session_minutes, 0.75) AS p75
FROM cart_events GROUP BY abandoned
