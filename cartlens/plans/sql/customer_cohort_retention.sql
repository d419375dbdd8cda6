-- Monthly cohorts by first cart and their activity in later months.
WITH active AS (SELECT DISTINCT customer_id, strftime(cart_date AT TIME ZONE 'UTC', '%Y-%m') AS month FROM cart_events WHERE customer_id IS NOT NULL),
cohort AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY 1),
per AS (
  SELECT c.cohort_month,
         ((CAST(substr(a.month, 1, 4) AS INTEGER) * 12 + CAST(substr(a.month, 6, 2) AS INTEGER))
          - (CAST(substr(c.cohort_month, 1, 4) AS INTEGER) * 12 + CAST(substr(c.cohort_month, 6, 2) AS INTEGER)))::INTEGER AS month_offset,
         count(*) AS active_customers
  FROM active a JOIN cohort c USING (customer_id) GROUP BY 1, 2
)
SELECT p.cohort_month, p.month_offset, s.cohort_size, p.active_customers,
       CASE WHEN (s.cohort_size) <> 0 THEN ((20000 * (p.active_customers)::HUGEINT + (s.cohort_size)) // (2 * (s.cohort_size)))::DOUBLE / 100 END AS retention_pct
FROM per p JOIN sizes s USING (cohort_month) ORDER BY 1, 2
