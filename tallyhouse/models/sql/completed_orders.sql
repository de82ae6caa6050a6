-- The order rows that count as sales.
SELECT * EXCLUDE (batch_id) FROM shop_orders WHERE order_status = 'completed' AND order_id IS NOT NULL
