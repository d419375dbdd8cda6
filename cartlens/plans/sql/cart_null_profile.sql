-- NULLs and exact distinct values per cart column.
SELECT 'cart_id' AS column_name, count(*) AS total_rows, count(*) - count(cart_id) AS null_rows, count(DISTINCT cart_id) AS distinct_values FROM cart_events
UNION ALL
SELECT 'customer_id' AS column_name, count(*) AS total_rows, count(*) - count(customer_id) AS null_rows, count(DISTINCT customer_id) AS distinct_values FROM cart_events
UNION ALL
SELECT 'product_id' AS column_name, count(*) AS total_rows, count(*) - count(product_id) AS null_rows, count(DISTINCT product_id) AS distinct_values FROM cart_events
UNION ALL
SELECT 'cart_date' AS column_name, count(*) AS total_rows, count(*) - count(cart_date) AS null_rows, count(DISTINCT cart_date) AS distinct_values FROM cart_events
UNION ALL
SELECT 'cart_value' AS column_name, count(*) AS total_rows, count(*) - count(cart_value) AS null_rows, count(DISTINCT cart_value) AS distinct_values FROM cart_events
UNION ALL
SELECT 'items_in_cart' AS column_name, count(*) AS total_rows, count(*) - count(items_in_cart) AS null_rows, count(DISTINCT items_in_cart) AS distinct_values FROM cart_events
UNION ALL
SELECT 'session_minutes' AS column_name, count(*) AS total_rows, count(*) - count(session_minutes) AS null_rows, count(DISTINCT session_minutes) AS distinct_values FROM cart_events
UNION ALL
SELECT 'traffic_source' AS column_name, count(*) AS total_rows, count(*) - count(traffic_source) AS null_rows, count(DISTINCT traffic_source) AS distinct_values FROM cart_events
UNION ALL
SELECT 'abandoned' AS column_name, count(*) AS total_rows, count(*) - count(abandoned) AS null_rows, count(DISTINCT abandoned) AS distinct_values FROM cart_events
UNION ALL
SELECT 'loaded_at' AS column_name, count(*) AS total_rows, count(*) - count(loaded_at) AS null_rows, count(DISTINCT loaded_at) AS distinct_values FROM cart_events
