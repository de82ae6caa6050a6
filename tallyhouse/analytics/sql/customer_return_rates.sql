WITH refunds AS (
    SELECT customer_id, order_id, max(total_amount) AS refund
    FROM shop_orders WHERE order_status = 'returned' AND order_id IS NOT NULL GROUP BY ALL
)
SELECT customer_id,
       count(DISTINCT order_id) AS total_order_attempts,
       count(DISTINCT order_id) FILTER (order_status = 'completed') AS completed_orders,
       count(DISTINCT order_id) FILTER (order_status = 'returned') AS returned_orders,
       count(DISTINCT order_id) FILTER (order_status = 'cancelled') AS cancelled_orders,
       (SELECT coalesce(sum(refund), 0) FROM refunds WHERE refunds.customer_id = o.customer_id)::DOUBLE
           AS returned_amount,
       (10000 * returned_orders // total_order_attempts + 5) // 10 / 1000 AS return_rate
FROM shop_orders AS o
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
GROUP BY customer_id
