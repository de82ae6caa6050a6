SELECT date_trunc('hour', landed_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       count(*) AS item_rows,
       count(*) - count(order_item_id) AS null_keys,
       count(*) - count(quantity) AS null_quantities,
       count(*) FILTER (quantity <= 0 OR quantity > 1000) AS invalid_quantities,
       count(*) FILTER (unit_price <= 0) AS invalid_prices,
       count(*) - count(order_item_id) FILTER (quantity BETWEEN 1 AND 1000 AND coalesce(unit_price, 1) > 0) AS bad_rows,
       bad_rows > 0.05 * item_rows AS alert
FROM order_items_raw
GROUP BY window_start
