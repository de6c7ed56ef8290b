-- Per cart: total over resolvable lines rounded once to cents, and the number of such lines.
WITH l AS (
  SELECT c.cart_id, CAST(p.price AS DECIMAL(20,6)) * c.quantity * (1 + CAST(s.tax_rate AS DECIMAL(20,6))) AS amount
  FROM cart_items c JOIN products p ON c.product_id = p.id JOIN sellers s ON p.seller_id = s.id),
t AS (SELECT cart_id, sum(amount) AS raw_total, count(*) AS item_count FROM l GROUP BY cart_id)
SELECT k.cart_id, CAST(round(COALESCE(t.raw_total, 0), 2) AS DOUBLE) AS total, COALESCE(t.item_count, 0) AS item_count
FROM (SELECT DISTINCT cart_id FROM cart_items) k LEFT JOIN t USING (cart_id)
