-- Monthly revenue as known at the end of each load month.
WITH c AS (SELECT strftime(cart_date AT TIME ZONE 'UTC', '%Y-%m') AS month, strftime(loaded_at AT TIME ZONE 'UTC', '%Y-%m') AS load_month, cart_value
           FROM cart_events WHERE abandoned = 0),
span AS (SELECT strftime(d, '%Y-%m') AS as_of_month FROM (
  SELECT unnest(generate_series(strptime(min(load_month) || '-01', '%Y-%m-%d'), strptime(max(load_month) || '-01', '%Y-%m-%d'), INTERVAL 1 MONTH)) AS d FROM c))
SELECT s.as_of_month, c.month, round(sum(c.cart_value), 2)::DOUBLE AS revenue
FROM span s JOIN c ON c.load_month <= s.as_of_month GROUP BY 1, 2 ORDER BY 1, 2
