-- uses: sold_items
SELECT DISTINCT order_id, product_id FROM sold_items WHERE product_id IS NOT NULL
