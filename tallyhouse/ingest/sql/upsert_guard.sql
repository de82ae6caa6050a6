-- uses: stored_keys
WITH landed (feed, landed_at, key_value, content) AS (
    SELECT 'orders', landed_at, order_id, json_array(*COLUMNS(* EXCLUDE (landing_id, landed_at))) FROM orders_raw
    UNION ALL
    SELECT 'order_items', landed_at, order_item_id, json_array(*COLUMNS(* EXCLUDE (landing_id, landed_at)))
    FROM order_items_raw
    UNION ALL
    SELECT 'customers', landed_at, customer_id, json_array(*COLUMNS(* EXCLUDE (landing_id, landed_at)))
    FROM customers_raw
    UNION ALL
    SELECT 'products', landed_at, product_id, json_array(*COLUMNS(* EXCLUDE (landing_id, landed_at))) FROM products_raw
),
repeated AS (
    SELECT feed, (landed_at AT TIME ZONE 'UTC')::DATE AS landing_day, key_value,
           count(*) AS source_rows, count(DISTINCT content) AS versions
    FROM landed
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT repeated.*, count(*) AS target_rows FROM repeated JOIN stored_keys USING (feed, key_value) GROUP BY ALL
