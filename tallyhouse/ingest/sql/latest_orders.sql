-- The last landed version of each order.
SELECT DISTINCT ON (order_id) * FROM orders_raw WHERE order_id IS NOT NULL ORDER BY landed_at DESC, landing_id DESC
