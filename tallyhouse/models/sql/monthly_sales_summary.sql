-- uses: completed_orders
SELECT date_trunc('month', order_date)::DATE AS month,
       count(*) AS total_orders,
       sum(total_amount)::DOUBLE AS total_spent,
       total_spent / count(total_amount) AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers
FROM completed_orders
GROUP BY month
