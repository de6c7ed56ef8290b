-- Cart lines with product name and price and seller tax rate; orphan lines drop out.
SELECT c.id, c.cart_id, c.product_id, c.quantity, p.name, p.price, p.seller_id, s.tax_rate
FROM cart_items c JOIN products p ON c.product_id = p.id JOIN sellers s ON p.seller_id = s.id
