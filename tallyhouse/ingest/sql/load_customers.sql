-- uses: loaded_records
WITH loaded AS (FROM loaded_records WHERE feed = 'customers' AND file_format = 'csv')
SELECT texts[1]::BIGINT AS customer_id,
       texts[2] AS first_name,
       texts[3] AS last_name,
       texts[4] AS email,
       texts[5] AS gender,
       texts[6]::DATE AS date_of_birth,
       texts[7]::DATE AS registration_date,
       texts[8] AS country,
       texts[9] AS city,
       batch_id
FROM loaded
UNION ALL BY NAME
SELECT * FROM shop_customers ANTI JOIN loaded ON customer_id = key_value
