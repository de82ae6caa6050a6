WITH stored (table_name, key_value, batch_id, content) AS (
    SELECT 'shop_orders', order_id, batch_id, json_array(*COLUMNS(* EXCLUDE (batch_id))) FROM shop_orders
    UNION ALL
    SELECT 'shop_order_items', order_item_id, batch_id, json_array(*COLUMNS(* EXCLUDE (batch_id))) FROM shop_order_items
    UNION ALL
    SELECT 'shop_customers', customer_id, batch_id, json_array(*COLUMNS(* EXCLUDE (batch_id))) FROM shop_customers
    UNION ALL
    SELECT 'shop_products', product_id, batch_id, json_array(*COLUMNS(* EXCLUDE (batch_id))) FROM shop_products
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT content) AS versions,
       count(DISTINCT batch_id) AS batches
FROM stored
GROUP BY ALL
HAVING count(key_value) > 1
