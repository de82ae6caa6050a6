-- uses: completed_orders
SELECT customer_id,
       count(*) AS total_orders,
       sum(total_amount)::DOUBLE AS total_spent,
       total_spent / count(total_amount) AS avg_order_value,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM completed_orders
GROUP BY customer_id
