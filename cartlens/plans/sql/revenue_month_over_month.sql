-- Month-over-month change of completed-cart revenue over every calendar month.
WITH m AS (SELECT strftime(cart_date AT TIME ZONE 'UTC', '%Y-%m') AS month, sum(cart_value) AS revenue FROM cart_events WHERE abandoned = 0 GROUP BY 1),
span AS (SELECT strftime(d, '%Y-%m') AS month FROM (
  SELECT unnest(generate_series(strptime(min(month) || '-01', '%Y-%m-%d'), strptime(max(month) || '-01', '%Y-%m-%d'), INTERVAL 1 MONTH)) AS d FROM m)),
f AS (SELECT s.month, coalesce(m.revenue, 0) AS revenue FROM span s LEFT JOIN m USING (month)),
l AS (SELECT month, revenue, lag(revenue) OVER (ORDER BY month) AS prev FROM f)
SELECT month, round(revenue, 2)::DOUBLE AS revenue, round(prev, 2)::DOUBLE AS previous_revenue,
       CASE WHEN ((prev * 100)::HUGEINT) <> 0 THEN sign(((revenue - prev) * 100)::HUGEINT) * sign((prev * 100)::HUGEINT) * ((2 * abs(10000 * (((revenue - prev) * 100)::HUGEINT)::HUGEINT) + abs((prev * 100)::HUGEINT)) // (2 * abs((prev * 100)::HUGEINT)))::DOUBLE / 100 END AS change_pct
FROM l ORDER BY month
