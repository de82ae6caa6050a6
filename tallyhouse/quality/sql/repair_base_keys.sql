WITH stored AS (
    SELECT 'shop_orders' AS table_name, order_id AS key_value, batch_id,
           to_json(struct_pack(*COLUMNS(* EXCLUDE (batch_id))))::VARCHAR AS content
    FROM shop_orders
    UNION ALL
    SELECT 'shop_order_items', order_item_id, batch_id, to_json(struct_pack(*COLUMNS(* EXCLUDE (batch_id))))::VARCHAR
    FROM shop_order_items
    UNION ALL
    SELECT 'shop_customers', customer_id, batch_id, to_json(struct_pack(*COLUMNS(* EXCLUDE (batch_id))))::VARCHAR
    FROM shop_customers
    UNION ALL
    SELECT 'shop_products', product_id, batch_id, to_json(struct_pack(*COLUMNS(* EXCLUDE (batch_id))))::VARCHAR
    FROM shop_products
),
ranked AS MATERIALIZED (
    SELECT *,
           rank() OVER (PARTITION BY table_name, key_value ORDER BY loaded_at DESC NULLS LAST) = 1 AS is_candidate,
           row_number() OVER (PARTITION BY table_name, key_value
                              ORDER BY loaded_at DESC NULLS LAST, batch_id DESC) AS place
    FROM stored LEFT JOIN (SELECT batch_id, max(execution_date) AS loaded_at FROM run_log GROUP BY ALL) USING (batch_id)
),
kept AS (
    SELECT table_name, key_value, any_value(content) AS kept_content, max(batch_id) AS kept_batch_id
    FROM ranked
    WHERE is_candidate
    GROUP BY ALL
    HAVING count(DISTINCT content) = 1
)
SELECT table_name, key_value, batch_id,
       CASE WHEN key_value IS NULL THEN 'no_key'
            WHEN kept_content IS NULL THEN 'conflict'
            WHEN content = kept_content THEN 'copy'
            ELSE 'outdated' END AS reason,
       kept_batch_id
FROM ranked LEFT JOIN kept USING (table_name, key_value)
WHERE kept_content IS NULL OR place > 1
