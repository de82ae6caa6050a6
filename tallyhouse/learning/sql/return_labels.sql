-- The settled orders of the held-out year, and whether they were returned.
SELECT order_id, bool_or(order_status = 'returned') AS returned
FROM shop_orders
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND order_status IN ('completed', 'returned')
GROUP BY order_id
HAVING min(order_date) >= '2025-01-01'
