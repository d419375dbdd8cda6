-- Products with tidy names and one spelling per category.
WITH t AS (SELECT product_id, nullif(trim(regexp_replace(product_name, '\s+', ' ', 'g')), '') AS product_name,
                  nullif(trim(category), '') AS category, price FROM products),
spellings AS (SELECT lower(category) AS k, category, count(*) AS n FROM t WHERE category IS NOT NULL GROUP BY 1, 2),
best AS (SELECT k, category AS canonical FROM (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY n DESC, category COLLATE "binary") AS r FROM spellings) WHERE r = 1)
SELECT product_id, product_name, b.canonical AS category, price FROM t LEFT JOIN best b ON lower(t.category) = b.k
