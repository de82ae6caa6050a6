-- The items of completed orders, with the earliest date of their order.
-- uses: completed_orders, identified_items
SELECT *
FROM identified_items
JOIN (SELECT order_id, min(order_date) AS order_date FROM completed_orders GROUP BY ALL) USING (order_id)
