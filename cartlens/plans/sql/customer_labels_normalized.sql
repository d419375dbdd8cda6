-- Customers with one spelling per gender, device and city.
WITH t AS (
  SELECT customer_id, age, nullif(trim(gender), '') AS g, nullif(trim(city), '') AS city, nullif(trim(device), '') AS d
  FROM customers
), spellings AS (
  SELECT lower(city) AS k, city, count(*) AS n FROM t WHERE city IS NOT NULL GROUP BY 1, 2
), best AS (
  SELECT k, city AS canonical FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY n DESC, city COLLATE "binary") AS r FROM spellings) WHERE r = 1
)
SELECT customer_id, CASE WHEN age BETWEEN 16 AND 110 THEN age END AS age,
       CASE WHEN lower(g) IN ('female', 'f') THEN 'Female' WHEN lower(g) IN ('male', 'm') THEN 'Male'
            ELSE upper(substr(g, 1, 1)) || lower(substr(g, 2)) END AS gender,
       b.canonical AS city,
       upper(substr(d, 1, 1)) || lower(substr(d, 2)) AS device
FROM t LEFT JOIN best b ON lower(t.city) = b.k
