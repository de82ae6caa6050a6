-- uses: loaded_records
WITH loaded AS (FROM loaded_records WHERE feed = 'orders' AND file_format = 'csv')
SELECT texts[1]::BIGINT AS order_id,
       texts[2]::BIGINT AS customer_id,
       texts[3]::DATE AS order_date,
       texts[4] AS shipping_address,
       texts[5] AS order_status,
       texts[6] AS payment_method,
       texts[7]::DECIMAL(16, 4) AS total_amount,
       batch_id
FROM loaded
UNION ALL BY NAME
SELECT * FROM shop_orders ANTI JOIN loaded ON order_id = key_value
