-- uses: loaded_records
WITH loaded AS (FROM loaded_records WHERE feed = 'order_items' AND file_format = 'csv')
SELECT texts[1]::BIGINT AS order_item_id,
       texts[2]::BIGINT AS order_id,
       texts[3]::BIGINT AS product_id,
       texts[4]::INT AS quantity,
       texts[5]::DECIMAL(12, 2) AS unit_price,
       texts[6]::DECIMAL(4, 2) AS discount,
       batch_id
FROM loaded
UNION ALL BY NAME
SELECT * FROM shop_order_items ANTI JOIN loaded ON order_item_id = key_value
