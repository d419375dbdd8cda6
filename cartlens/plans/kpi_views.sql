-- The seventeen KPIs as catalog views over {db}.cart_events, {db}.customers and
-- {db}.products. Each returns the rows of the plan of its name in kpis.py. Carts
-- are summed per customer or product before a join, so that one with a large
-- share of all carts is one row in it.

-- A quotient rounded half away from zero to two decimals, from whole numbers or
-- amounts with two decimals. NULL without a divisor.
CREATE OR REPLACE FUNCTION {db}.ratio2(n DECIMAL(36, 2), d BIGINT) RETURNS DOUBLE
RETURN CASE WHEN d > 0 THEN sign(n) * ((CAST(200 * abs(n) AS DECIMAL(38, 0)) + d) DIV (2 * d)) / 100 END;

CREATE OR REPLACE VIEW {db}.abandonment_rate AS
SELECT count(*) AS total_carts, sum(abandoned) AS abandoned_carts,
       {db}.ratio2(100 * sum(abandoned), count(*)) AS abandonment_pct
FROM {db}.cart_events;

CREATE OR REPLACE VIEW {db}.abandonment_by_session_length AS
WITH bands AS (
  SELECT CASE WHEN session_minutes < 5 THEN '01: <5' WHEN session_minutes < 15 THEN '02: 5-15'
              WHEN session_minutes < 30 THEN '03: 15-30' ELSE '04: 30+' END AS session_band,
         count(*) AS abandoned_carts
  FROM {db}.cart_events WHERE abandoned = 1 GROUP BY 1
)
SELECT session_band, abandoned_carts,
       {db}.ratio2(100 * abandoned_carts, all_abandoned) AS share_of_abandoned_pct
FROM (SELECT *, sum(abandoned_carts) OVER () AS all_abandoned FROM bands) ORDER BY session_band;

CREATE OR REPLACE VIEW {db}.abandonment_by_device AS
WITH per_customer AS (
  SELECT customer_id, count(*) AS carts, sum(abandoned) AS abandoned
  FROM {db}.cart_events WHERE customer_id IS NOT NULL GROUP BY customer_id
), devices AS (
  SELECT device, sum(carts) AS total_carts, sum(abandoned) AS abandoned_carts
  FROM per_customer JOIN {db}.customers USING (customer_id) GROUP BY device
)
SELECT device, total_carts, abandoned_carts, {db}.ratio2(100 * abandoned_carts, total_carts) AS abandonment_pct,
       {db}.ratio2(100 * abandoned_carts, all_abandoned) AS share_of_abandoned_pct
FROM (SELECT *, sum(abandoned_carts) OVER () AS all_abandoned FROM devices) ORDER BY abandonment_pct DESC, device;

CREATE OR REPLACE VIEW {db}.gross_revenue AS
SELECT CAST(sum(cart_value) AS DOUBLE) AS revenue FROM {db}.cart_events WHERE abandoned = 0;

CREATE OR REPLACE VIEW {db}.abandonment_by_cart_value AS
WITH bands AS (
  SELECT CASE WHEN cart_value < 300 THEN '01: <300' WHEN cart_value < 600 THEN '02: 300-600'
              WHEN cart_value < 900 THEN '03: 600-900' ELSE '04: 900+' END AS value_band,
         count(*) AS total_carts, sum(abandoned) AS abandoned_carts
  FROM {db}.cart_events GROUP BY 1
)
SELECT value_band, total_carts, abandoned_carts, {db}.ratio2(100 * abandoned_carts, total_carts) AS abandonment_pct,
       {db}.ratio2(100 * abandoned_carts, all_abandoned) AS share_of_abandoned_pct
FROM (SELECT *, sum(abandoned_carts) OVER () AS all_abandoned FROM bands) ORDER BY value_band;

CREATE OR REPLACE VIEW {db}.abandonment_by_traffic_source AS
WITH sources AS (
  SELECT traffic_source, count(*) AS total_carts, sum(abandoned) AS abandoned_carts
  FROM {db}.cart_events GROUP BY traffic_source
)
SELECT traffic_source, total_carts, abandoned_carts, {db}.ratio2(100 * abandoned_carts, total_carts) AS abandonment_pct,
       {db}.ratio2(100 * abandoned_carts, all_abandoned) AS share_of_abandoned_pct
FROM (SELECT *, sum(abandoned_carts) OVER () AS all_abandoned FROM sources) ORDER BY abandonment_pct DESC, traffic_source;

CREATE OR REPLACE VIEW {db}.customers_by_device_gender AS
WITH counted AS (SELECT device, gender, count(*) AS customer_count FROM {db}.customers GROUP BY device, gender)
SELECT device, gender, customer_count,
       {db}.ratio2(100 * customer_count, of_device) AS share_within_device_pct
FROM (SELECT *, sum(customer_count) OVER (PARTITION BY device) AS of_device FROM counted) ORDER BY device, gender;

CREATE OR REPLACE VIEW {db}.revenue_by_category AS
WITH per_product AS (
  SELECT product_id, sum(cart_value) AS revenue
  FROM {db}.cart_events WHERE abandoned = 0 AND product_id IS NOT NULL GROUP BY product_id
)
SELECT category, CAST(sum(revenue) AS DOUBLE) AS revenue
FROM per_product JOIN {db}.products USING (product_id) GROUP BY category ORDER BY revenue DESC, category;

CREATE OR REPLACE VIEW {db}.top_products_by_revenue AS
WITH per_product AS (
  SELECT product_id, sum(cart_value) AS revenue
  FROM {db}.cart_events WHERE abandoned = 0 AND product_id IS NOT NULL GROUP BY product_id
), ranked AS (
  SELECT category, product_id, product_name, revenue,
         row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product_id) AS position
  FROM per_product JOIN {db}.products USING (product_id)
)
SELECT category, product_id, product_name, CAST(revenue AS DOUBLE) AS revenue, CAST(position AS BIGINT) AS position
FROM ranked WHERE position <= 3 ORDER BY category, position;

CREATE OR REPLACE VIEW {db}.top_products_by_units AS
WITH per_product AS (
  SELECT product_id, sum(items_in_cart) AS units_sold
  FROM {db}.cart_events WHERE abandoned = 0 AND product_id IS NOT NULL GROUP BY product_id
), ranked AS (
  SELECT category, product_id, product_name, units_sold,
         row_number() OVER (PARTITION BY category ORDER BY units_sold DESC NULLS LAST, product_id) AS position
  FROM per_product JOIN {db}.products USING (product_id)
)
SELECT category, product_id, product_name, units_sold, CAST(position AS BIGINT) AS position
FROM ranked WHERE position <= 3 ORDER BY category, position;

CREATE OR REPLACE VIEW {db}.avg_cart_value AS
SELECT {db}.ratio2(sum(cart_value), count(cart_value)) AS avg_cart_value FROM {db}.cart_events;

CREATE OR REPLACE VIEW {db}.avg_session_minutes AS
SELECT {db}.ratio2(sum(session_minutes), count(session_minutes)) AS avg_session_minutes FROM {db}.cart_events;

CREATE OR REPLACE VIEW {db}.avg_items_per_cart AS
SELECT {db}.ratio2(sum(items_in_cart), count(items_in_cart)) AS avg_items_per_cart FROM {db}.cart_events;

CREATE OR REPLACE VIEW {db}.city_summary AS
WITH per_customer AS (
  SELECT customer_id, sum(CASE WHEN abandoned = 0 THEN cart_value ELSE 0 END) AS revenue, true AS has_cart
  FROM {db}.cart_events WHERE customer_id IS NOT NULL GROUP BY customer_id
), cities AS (
  SELECT city, count(customer_id) AS customer_count, sum(CASE WHEN has_cart THEN revenue ELSE 0 END) AS revenue
  FROM {db}.customers LEFT JOIN per_customer USING (customer_id) GROUP BY city
)
SELECT city, customer_count, CAST(revenue AS DOUBLE) AS revenue, {db}.ratio2(revenue, customer_count) AS revenue_per_customer
FROM cities ORDER BY revenue DESC, city;

CREATE OR REPLACE VIEW {db}.revenue_by_device AS
WITH per_customer AS (
  SELECT customer_id, sum(cart_value) AS revenue
  FROM {db}.cart_events WHERE abandoned = 0 AND customer_id IS NOT NULL GROUP BY customer_id
)
SELECT device, CAST(sum(revenue) AS DOUBLE) AS revenue
FROM per_customer JOIN {db}.customers USING (customer_id) GROUP BY device ORDER BY revenue DESC, device;

CREATE OR REPLACE VIEW {db}.revenue_by_month AS
SELECT substring(CAST(date_from_unix_date(CAST(floor(unix_micros(cart_date) / 86400000000) AS INT)) AS STRING), 1, 7) AS month,
       CAST(sum(cart_value) AS DOUBLE) AS revenue
FROM {db}.cart_events WHERE abandoned = 0 GROUP BY 1 ORDER BY month;

CREATE OR REPLACE VIEW {db}.traffic_source_summary AS
SELECT traffic_source, count(DISTINCT customer_id) AS customer_count,
       CAST(sum(CASE WHEN abandoned = 0 THEN cart_value ELSE 0 END) AS DOUBLE) AS revenue
FROM {db}.cart_events GROUP BY traffic_source ORDER BY revenue DESC, traffic_source;
