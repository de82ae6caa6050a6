SELECT i.landing_id AS item_landing_id, o.landing_id AS order_landing_id, order_item_id, i.order_id,
       (unit_price::DECIMAL(24, 2) * quantity * (1 - discount))::DOUBLE AS net_amount, customer_id, order_status
FROM order_items_raw AS i
LEFT JOIN orders_raw AS o
       ON o.order_id = i.order_id AND abs(epoch_us(o.landed_at) - epoch_us(i.landed_at)) <= 24 * 3600000000
