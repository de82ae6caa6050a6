WITH states AS (
    SELECT * FROM customers_raw
    UNION ALL BY NAME
    SELECT * FROM (SELECT DISTINCT * EXCLUDE (batch_id) FROM shop_customers)
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
),
changes AS (
    SELECT * EXCLUDE (state)
    FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (landing_id, landed_at))) AS state FROM states)
    WHERE customer_id IS NOT NULL
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY landed_at NULLS FIRST, landing_id)
)
SELECT * EXCLUDE (landing_id, landed_at),
       row_number() OVER in_turn::INT AS version,
       landed_at AS valid_from,
       lead(landed_at) OVER in_turn AS valid_to,
       lead(customer_id) OVER in_turn IS NULL AS is_current
FROM changes
WINDOW in_turn AS (PARTITION BY customer_id ORDER BY landed_at NULLS FIRST, landing_id)
