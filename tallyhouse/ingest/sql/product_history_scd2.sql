WITH states AS (
    SELECT * FROM products_raw
    UNION ALL BY NAME
    SELECT * FROM (SELECT DISTINCT * EXCLUDE (batch_id) FROM shop_products)
    QUALIFY count(*) OVER (PARTITION BY product_id) = 1
),
changes AS (
    SELECT * EXCLUDE (state)
    FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (landing_id, landed_at))) AS state FROM states)
    WHERE product_id IS NOT NULL
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY landed_at NULLS FIRST, landing_id)
)
SELECT * EXCLUDE (landing_id, landed_at),
       row_number() OVER in_turn::INT AS version,
       landed_at AS valid_from,
       lead(landed_at) OVER in_turn AS valid_to,
       lead(product_id) OVER in_turn IS NULL AS is_current
FROM changes
WINDOW in_turn AS (PARTITION BY product_id ORDER BY landed_at NULLS FIRST, landing_id)
