-- Rows are compared as JSON objects, so that one statement serves all four feeds.
WITH states (feed, key_value, landed_at, landing_id, content) AS (
    SELECT 'orders', order_id, landed_at, landing_id, to_json(r) FROM orders_raw AS r
    UNION ALL SELECT 'order_items', order_item_id, landed_at, landing_id, to_json(r) FROM order_items_raw AS r
    UNION ALL SELECT 'customers', customer_id, landed_at, landing_id, to_json(r) FROM customers_raw AS r
    UNION ALL SELECT 'products', product_id, landed_at, landing_id, to_json(r) FROM products_raw AS r
    UNION ALL SELECT 'orders', order_id, NULL, NULL, to_json(r) FROM shop_orders AS r
    UNION ALL SELECT 'order_items', order_item_id, NULL, NULL, to_json(r) FROM shop_order_items AS r
    UNION ALL SELECT 'customers', customer_id, NULL, NULL, to_json(r) FROM shop_customers AS r
    UNION ALL SELECT 'products', product_id, NULL, NULL, to_json(r) FROM shop_products AS r
),
dated AS (SELECT *, (landed_at AT TIME ZONE 'UTC')::DATE AS landing_day FROM states WHERE key_value IS NOT NULL),
daily AS (
    SELECT DISTINCT ON (feed, key_value, landing_day) * FROM dated
    WHERE landing_day IS NOT NULL
    ORDER BY landed_at DESC, landing_id DESC
),
sequenced AS (
    SELECT *, lag(landing_day) OVER (PARTITION BY feed, key_value ORDER BY landing_day) AS day_before FROM daily
),
cells AS (
    SELECT d.feed, d.landing_day, d.key_value, d.content, p.content AS previous,
           unnest(json_keys(d.content)) AS column_name
    FROM sequenced AS d
    JOIN (FROM daily UNION ALL FROM dated WHERE landing_day IS NULL) AS p
      ON p.feed = d.feed AND p.key_value = d.key_value AND p.landing_day IS NOT DISTINCT FROM d.day_before
)
SELECT feed, landing_day, column_name, count(DISTINCT key_value) AS changed_records
FROM cells
WHERE column_name NOT IN ('landing_id', 'landed_at')
  AND (content ->> column_name) IS DISTINCT FROM (previous ->> column_name)
GROUP BY ALL
