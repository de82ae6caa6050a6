SELECT * EXCLUDE (batch_id) RENAME (price AS unit_price) FROM shop_products
