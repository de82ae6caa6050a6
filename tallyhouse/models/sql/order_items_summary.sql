-- uses: completed_orders, identified_items
SELECT order_date AS order_day,
       sum(quantity)::BIGINT AS total_quantity,
       sum(gross)::DOUBLE AS total_revenue,
       sum(discount)::DOUBLE AS total_discount,
       count(DISTINCT order_item_id) AS total_order_items
FROM identified_items JOIN completed_orders USING (order_id)
GROUP BY ALL
