-- The items sold per category and day.
-- uses: completed_orders, identified_items
SELECT category, order_day, count(*) AS items
FROM identified_items
JOIN (SELECT order_id, min(order_date) AS order_day FROM completed_orders GROUP BY ALL) USING (order_id)
JOIN (SELECT product_id, min(category) AS category FROM shop_products GROUP BY ALL) USING (product_id)
WHERE category IS NOT NULL AND order_day IS NOT NULL
GROUP BY ALL
