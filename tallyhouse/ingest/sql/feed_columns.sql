-- The data columns of each feed, in order, with their types.
SELECT feed, string_split(names, ' ') AS names, string_split(types, ' ') AS types
FROM (VALUES
    ('orders',
     'order_id customer_id order_date shipping_address order_status payment_method total_amount',
     'bigint bigint date text text text decimal(16,4)'),
    ('order_items',
     'order_item_id order_id product_id quantity unit_price discount',
     'bigint bigint bigint int decimal(12,2) decimal(4,2)'),
    ('customers',
     'customer_id first_name last_name email gender date_of_birth registration_date country city',
     'bigint text text text text date date text text'),
    ('products',
     'product_id product_name category brand price currency is_active',
     'bigint text text text decimal(12,2) text boolean')
) AS declared (feed, names, types)
