-- Item rows with an id, and their exact amounts.
SELECT * EXCLUDE (batch_id), unit_price::DECIMAL(24, 2) * quantity AS gross, gross - gross * discount AS net
FROM shop_order_items
WHERE order_item_id IS NOT NULL
