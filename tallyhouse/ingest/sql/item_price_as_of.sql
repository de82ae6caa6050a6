SELECT i.landing_id, i.order_item_id, i.product_id, i.unit_price,
       if(p.landing_id IS NULL, s.price, p.price) AS list_price,
       CASE WHEN p.landing_id IS NOT NULL THEN 'landed' WHEN s.product_id IS NOT NULL THEN 'stored' ELSE 'none' END
           AS price_source,
       (i.unit_price - list_price)::DOUBLE AS price_gap
FROM order_items_raw AS i
LEFT JOIN products_raw AS p ON p.product_id = i.product_id AND p.landed_at <= i.landed_at
LEFT JOIN (SELECT product_id, max(price) AS price FROM shop_products GROUP BY ALL) AS s ON s.product_id = i.product_id
QUALIFY row_number() OVER (PARTITION BY i.landing_id ORDER BY p.landed_at DESC, p.landing_id DESC) = 1
