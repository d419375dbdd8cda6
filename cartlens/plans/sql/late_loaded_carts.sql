-- Per cart month, rows loaded more than 30 days late and their revenue.
SELECT strftime(cart_date AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS carts,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(cart_date) > 2592000000000) AS late_carts,
       CASE WHEN (count(*)) <> 0 THEN ((20000 * (count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(cart_date) > 2592000000000))::HUGEINT + (count(*))) // (2 * (count(*))))::DOUBLE / 100 END AS late_pct,
       coalesce(round(sum(cart_value) FILTER (WHERE abandoned = 0 AND epoch_us(loaded_at) - epoch_us(cart_date) > 2592000000000), 2), 0)::DOUBLE AS late_revenue
FROM cart_events GROUP BY 1 ORDER BY 1
