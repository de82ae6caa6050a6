-- uses: completed_orders
SELECT payment_method, count(*) AS total_orders, sum(total_amount)::DOUBLE AS total_revenue
FROM completed_orders
GROUP BY ALL
