WITH latest AS (
    SELECT * EXCLUDE (landing_id, landed_at), 'batch-landing' AS batch_id
    FROM order_items_raw
    QUALIFY order_item_id IS NULL
         OR row_number() OVER (PARTITION BY order_item_id ORDER BY landed_at DESC, landing_id DESC) = 1
)
SELECT unnest(if(
    l.order_item_id IS NOT NULL
    AND (s.order_id, s.product_id, s.quantity, s.unit_price, s.discount)
        IS DISTINCT FROM (l.order_id, l.product_id, l.quantity, l.unit_price, l.discount),
    l, s))
FROM shop_order_items AS s LEFT JOIN latest AS l ON l.order_item_id = s.order_item_id
UNION ALL BY NAME
SELECT * FROM latest ANTI JOIN shop_order_items USING (order_item_id)
