-- When each customer first bought each product.
-- uses: purchases
SELECT customer_id, product_id, min(order_date) AS first_bought
FROM purchases JOIN shop_order_items USING (order_id)
WHERE product_id IS NOT NULL
GROUP BY ALL
