-- A full rebuild from the merged orders.
-- uses: latest_orders
WITH merged AS (
    FROM shop_orders ANTI JOIN latest_orders USING (order_id)
    UNION ALL BY NAME
    SELECT l.* FROM latest_orders AS l LEFT JOIN shop_orders USING (order_id)
)
SELECT customer_id,
       count(*) AS total_orders,
       sum(total_amount)::DOUBLE AS total_spent,
       avg(total_amount) AS avg_order_value,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM merged
WHERE order_status = 'completed' AND order_id IS NOT NULL
GROUP BY customer_id
