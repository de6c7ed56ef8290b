-- The 20 products with the smallest ids.
SELECT id, name, price, CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS rank
FROM products ORDER BY id LIMIT 20
