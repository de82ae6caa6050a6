-- uses: latest_orders
SELECT * EXCLUDE (landed_at), 'batch-' || (landed_at AT TIME ZONE 'UTC')::DATE AS batch_id
FROM (FROM latest_orders UNION ALL FROM orders_raw WHERE order_id IS NULL)
UNION ALL BY NAME
SELECT * FROM shop_orders ANTI JOIN orders_raw USING (order_id)
