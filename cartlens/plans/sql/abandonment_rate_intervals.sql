-- Abandonment rate per channel with a 95% Wilson score interval.
WITH g AS (SELECT traffic_source, count(*) AS n, count(*) FILTER (WHERE abandoned = 1) AS k FROM cart_events
           WHERE abandoned IN (0, 1) GROUP BY 1),
z AS (SELECT 1.959963984540054::DOUBLE AS z)
SELECT traffic_source, n, k, 100.0 * k / n AS rate_pct,
       100 * ((k / n::DOUBLE + z*z/(2*n) - z * sqrt((k / n::DOUBLE) * (1 - k / n::DOUBLE) / n + z*z/(4*n*n))) / (1 + z*z/n)) AS low_pct,
       100 * ((k / n::DOUBLE + z*z/(2*n) + z * sqrt((k / n::DOUBLE) * (1 - k / n::DOUBLE) / n + z*z/(4*n*n))) / (1 + z*z/n)) AS high_pct
FROM g, z ORDER BY rate_pct DESC, traffic_source NULLS FIRST
