-- The loaded tables, in which each row has the batch id of the last delivery that really changed it.
-- uses: committed_records
WITH typed AS (
    SELECT feed, drop_date, key_value, texts[1]::BIGINT AS order_id, texts[2]::BIGINT AS customer_id,
           texts[3]::DATE AS order_date, texts[4] AS shipping_address, texts[5] AS order_status,
           texts[6] AS payment_method, texts[7]::DECIMAL(16, 4) AS total_amount
    FROM committed_records WHERE file_format = 'csv' AND feed = 'orders'
    UNION ALL BY NAME
    SELECT feed, drop_date, key_value, texts[1]::BIGINT AS order_item_id, texts[2]::BIGINT AS order_id,
           texts[3]::BIGINT AS product_id, texts[4]::INT AS quantity, texts[5]::DECIMAL(12, 2) AS unit_price,
           texts[6]::DECIMAL(4, 2) AS discount
    FROM committed_records WHERE file_format = 'csv' AND feed = 'order_items'
    UNION ALL BY NAME
    SELECT feed, drop_date, key_value, texts[1]::BIGINT AS customer_id, texts[2] AS first_name,
           texts[3] AS last_name, texts[4] AS email, texts[5] AS gender, texts[6]::DATE AS date_of_birth,
           texts[7]::DATE AS registration_date, texts[8] AS country, texts[9] AS city
    FROM committed_records WHERE file_format = 'csv' AND feed = 'customers'
    UNION ALL BY NAME
    SELECT feed, drop_date, key_value, texts[1]::BIGINT AS product_id, texts[2] AS product_name,
           texts[3] AS category, texts[4] AS brand, texts[5]::DECIMAL(12, 2) AS price, texts[6] AS currency,
           texts[7]::BOOLEAN AS is_active
    FROM committed_records WHERE file_format = 'csv' AND feed = 'products'
    UNION ALL BY NAME SELECT 'orders' AS feed, order_id AS key_value, * FROM shop_orders
    UNION ALL BY NAME SELECT 'order_items' AS feed, order_item_id AS key_value, * FROM shop_order_items
    UNION ALL BY NAME SELECT 'customers' AS feed, customer_id AS key_value, * FROM shop_customers
    UNION ALL BY NAME SELECT 'products' AS feed, product_id AS key_value, * FROM shop_products
),
versions AS MATERIALIZED (
    SELECT row_number() OVER () AS version, feed, key_value, coalesce(drop_date, DATE '0001-01-01') AS day,
           coalesce('batch-' || drop_date, batch_id) AS batch_id,
           struct_pack(*COLUMNS(* EXCLUDE (feed, drop_date, key_value, batch_id))) AS content
    FROM typed
),
-- Each version on the first day of its key becomes a row, which then goes through all later versions.
firsts AS (FROM versions QUALIFY key_value IS NULL OR day = min(day) OVER (PARTITION BY feed, key_value)),
lives AS (
    SELECT version, feed, day, batch_id, content FROM firsts
    UNION ALL
    SELECT firsts.version, feed, later.day, later.batch_id, later.content
    FROM firsts JOIN versions AS later USING (feed, key_value)
    WHERE later.day > firsts.day
),
changes AS (FROM lives QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY version ORDER BY day))
SELECT feed, content.*, batch_id FROM changes QUALIFY day = max(day) OVER (PARTITION BY version)
