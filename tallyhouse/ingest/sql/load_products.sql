-- uses: loaded_records
WITH loaded AS (FROM loaded_records WHERE feed = 'products' AND file_format = 'csv')
SELECT texts[1]::BIGINT AS product_id,
       texts[2] AS product_name,
       texts[3] AS category,
       texts[4] AS brand,
       texts[5]::DECIMAL(12, 2) AS price,
       texts[6] AS currency,
       texts[7]::BOOLEAN AS is_active,
       batch_id
FROM loaded
UNION ALL BY NAME
SELECT * FROM shop_products ANTI JOIN loaded ON product_id = key_value
