-- The key of every row of the base tables.
SELECT 'orders' AS feed, order_id AS key_value FROM shop_orders
UNION ALL SELECT 'order_items', order_item_id FROM shop_order_items
UNION ALL SELECT 'customers', customer_id FROM shop_customers
UNION ALL SELECT 'products', product_id FROM shop_products
