-- uses: latest_orders
WITH sides AS (
    SELECT *, false AS is_after FROM shop_orders
    UNION ALL BY NAME
    SELECT *, true AS is_after FROM shop_orders ANTI JOIN latest_orders USING (order_id)
    UNION ALL BY NAME
    SELECT l.*, true AS is_after FROM latest_orders AS l LEFT JOIN shop_orders USING (order_id)
)
SELECT date_trunc('month', order_date)::DATE AS month,
       count(*) FILTER (is_after) AS total_orders,
       (sum(total_amount) FILTER (is_after))::DOUBLE AS total_spent,
       avg(total_amount) FILTER (is_after) AS avg_order_value,
       count(DISTINCT customer_id) FILTER (is_after) AS unique_customers,
       total_orders - count(*) FILTER (NOT is_after) AS orders_change,
       coalesce(sum(if(is_after, total_amount, -total_amount)), 0)::DOUBLE AS spent_change
FROM sides
WHERE order_status = 'completed' AND order_id IS NOT NULL
GROUP BY month
